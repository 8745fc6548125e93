import pytest

from tellscope.llm.__main__ import JOBS, main
from tellscope.llm.queries import MULTILINGUAL_RANKS, PACKING_TOKENIZER
from tellscope.llm.tables import get_tokenizer_path

# Job name -> (input table, CLI options, SQL predicate that at least one output row must satisfy).
CASES = {
    "filter-urls": ("pages", "--rules {rules}", "verdict = 'block' AND rule = 'org'"),
    "extract-text": ("pages", "", "n_chars > 100"),
    "judge-quality": ("documents", "--max-loss 0.2", "kept"),
    "group-similar": ("documents", "", "component_id < doc_id"),
    "cut-repeats": ("documents", "", "length(text) < n_chars"),
    "plant-examples": (
        "documents",
        "--count 50",
        "size(spans) = 1 AND length(text) > 60",
    ),
    "redact": ("documents", "", "contains(text, '[EMAIL]')"),
    "find-secrets": ("documents", "--ledger {ledger}", "length(blob_id) = 64"),
    "tokenize": ("documents", "--ranks {ranks}", "size(ids) > 100"),
    "pack": (
        "documents",
        "--tokenizer {tokenizer} --end-id 1",
        "length(ids) = 4 * 2048",
    ),
    "search": ("embeddings", "--queries {table} --k 2", "rank = 2"),
    "mine-negatives": (
        "embeddings",
        "--anchors {table}",
        "negative_score < positive_score",
    ),
    "fingerprint": ("documents", "", "length(fingerprint) = 528"),
    "rank": ("documents", "--items {items} --k 3", "rank = 3"),
}


@pytest.mark.slow
@pytest.mark.parametrize("job", [job.__name__.replace("_", "-") for job in JOBS])
def test_job_writes_expected_output(spark, tables, tmp_path, output, job):
    table_name, options, predicate = CASES[job]
    paths = {
        "table": f"{tables('sf0.001')}/{table_name}.parquet",
        "items": f"{tables('sf0.001')}/benchmark.parquet",
        "rules": tmp_path / "rules.csv",
        "ledger": tmp_path / "ledger",
        "ranks": get_tokenizer_path(MULTILINGUAL_RANKS),
        "tokenizer": get_tokenizer_path(PACKING_TOKENIZER),
    }
    paths["rules"].write_text("host,path,verdict\norg,,block\n")
    main(
        [job, paths["table"], output, *(arg.format(**paths) for arg in options.split())]
    )
    assert not spark.read.parquet(output).filter(predicate).isEmpty()
