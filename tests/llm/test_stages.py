import pytest

from tellscope.llm.stages import run_stage
from tests.compare import collect_sorted_tuples


def test_stages_rerun_only_when_input_changes(spark, tmp_path):
    source_path, calls = str(tmp_path / "source"), []

    def double_ids(df):
        calls.append(df)
        return df.selectExpr("2 * id AS id")

    def run_both_stages():
        first_stage_df = run_stage(
            spark.read.parquet(source_path), double_ids, str(tmp_path / "first")
        )
        return collect_sorted_tuples(
            run_stage(first_stage_df, double_ids, str(tmp_path / "second"))
        ), len(calls)

    spark.range(0).write.parquet(source_path)
    assert run_both_stages() == run_both_stages() == ([], 2)
    spark.range(1, 3).write.mode("append").parquet(source_path)
    assert run_both_stages() == run_both_stages() == ([(4,), (8,)], 4)


def test_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path, output):
    spark.range(1).write.parquet(output)
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        run_stage(spark.read.parquet(output), lambda df: df, str(tmp_path))
