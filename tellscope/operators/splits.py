"""Stratified train, val and test splits with exact quotas.

Every image or artist gets a pseudo-random sampling key. The lowest keys in a stratum go to test,
the next to val. Only the keys at those two cutoffs have to be found; assigning a split is then
a comparison with constants, so the images themselves are never sorted or shuffled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellscope.errors import DataCheckError, UsageError
from tellscope.functions.draws import draw, seeded_uniform
from tellscope.functions.text import translate
from tellscope.operators.manifest import unpivot_splits
from tellscope.operators.ranking import rank_bucketed_rows, bucket_by_hash
from tellscope.runtime import collect_bounded, union_all
from tellscope.sources.catalog import Catalog
from tellscope.study import CROSS_SPLITS, SEED, SPLIT_COLUMNS, SPLIT_NAMES

# Percentage held out of training, and the percentage of that assigned to test rather than val.
HELD_OUT_PERCENT = 30
TEST_PERCENT = 50
CROSS_VAL_PERCENT = 20

_NAMED_ARTISTS = 5


@dataclass(frozen=True)
class _Stratum:
    """Sampling specification for the images, or the artists, of a set of sources."""

    name: str
    sources: list[str]
    held_out_percent: int = HELD_OUT_PERCENT
    test_percent: int = TEST_PERCENT
    by_artist: bool = False

    @property
    def strata(self) -> dict[str, str]:
        """Map each source to its stratum. Artists span sources, so they share one stratum."""
        return {
            s: self.name if self.by_artist else f"{self.name}/{s}" for s in self.sources
        }

    def ticket(self, seed: int) -> list[Column]:
        sampling_unit = F.col("artist" if self.by_artist else "image_path")
        return [
            draw(seed, self.name, sampling_unit).alias("draw"),
            sampling_unit.alias("holder"),
        ]


def apportion(percent: int, sizes: Mapping[str, int]) -> dict[str, int]:
    """Allocate `percent` of the total, rounded up, across `sizes` by largest remainder."""
    total = sum(sizes.values())
    target_count = -(-total * percent // 100)
    quotas = {
        name: divmod(size * target_count, total or 1) for name, size in sizes.items()
    }
    unallocated = target_count - sum(base for base, _ in quotas.values())
    rounded_up = sorted(quotas, key=lambda name: (-quotas[name][1], name))[:unallocated]
    return {name: base + (name in rounded_up) for name, (base, _) in quotas.items()}


def assign_splits(
    images_df: DataFrame,
    catalog: Catalog,
    split_columns: Sequence[str] = SPLIT_COLUMNS,
    seed: int = SEED,
) -> DataFrame:
    """Add split columns to distinct images. `images_df` is read several times; materialize it.

    - `split_random` is 70/15/15 in every source.
    - `split_cross_a` and `split_cross_b` are 80/20 train and val in their training sources;
      all other sources are test.
    - `split_artist` splits art 70/15/15 by artist, and photos as `split_random` does. It requires
      the column `artist`.
    """
    specs_by_column = {
        column: _build_strata(column, catalog) for column in split_columns
    }
    cutoffs = _find_split_cutoffs(
        images_df, [spec for specs in specs_by_column.values() for spec in specs], seed
    )
    split_exprs = {}
    for column, specs in specs_by_column.items():
        split_by_source = {}
        for spec in specs:
            sampling_key = F.struct(*spec.ticket(seed))
            for source, stratum in spec.strata.items():
                cases = [
                    F.when(sampling_key <= cutoff, name)
                    for name, cutoff in cutoffs.get(stratum, [])
                ]
                split_by_source[source] = F.coalesce(*cases, F.lit("train"))
        default_split = "test" if column in CROSS_SPLITS else None
        split_exprs[column] = translate(
            F.col("source_dataset"), split_by_source, default_split
        ).cast("string")
    return images_df.withColumns(split_exprs)


def hash_split(seed: int = SEED) -> Column:
    """Split about 70/15/15 by `image_path` alone, so adding images never reassigns old ones."""
    uniform_value = seeded_uniform(seed, "stable split", "image_path")
    held_out_fraction = HELD_OUT_PERCENT / 100
    return (
        F.when(uniform_value < held_out_fraction * TEST_PERCENT / 100, "test")
        .when(uniform_value < held_out_fraction, "val")
        .otherwise("train")
    )


def find_leaking_artists(
    rows: DataFrame, split_columns: Sequence[str] = SPLIT_COLUMNS
) -> DataFrame:
    """Find the artists with rows in more than one of train, val and test, per split column."""
    count_columns = [f"{name}_rows" for name in SPLIT_NAMES]
    split_count_expr = " + ".join(f"int({column} > 0)" for column in count_columns)
    return (
        unpivot_splits(rows.filter("artist IS NOT NULL"), ["artist"], split_columns)
        .groupBy("split_column", "artist")
        .agg(
            *[
                F.expr(f"count_if(split_name = '{name}') AS {name}_rows")
                for name in SPLIT_NAMES
            ]
        )
        .selectExpr(
            "split_column",
            "artist",
            f"{split_count_expr} AS split_count",
            *count_columns,
        )
        .filter("split_count > 1")
    )


def require_disjoint_artists(rows: DataFrame) -> None:
    """Raise `DataCheckError` if an artist appears in more than one split of `split_artist`."""
    leaks = (
        find_leaking_artists(rows, ["split_artist"])
        .orderBy("artist")
        .take(_NAMED_ARTISTS)
    )
    if leaks:
        raise DataCheckError(
            f"artists in more than one split: {[row.artist for row in leaks]}"
        )


def _build_strata(split_column: str, catalog: Catalog) -> list[_Stratum]:
    if split_column == "split_random":
        return [_Stratum(split_column, catalog.names())]
    if split_column in CROSS_SPLITS:
        return [
            _Stratum(
                split_column,
                catalog.names(trains_in=split_column),
                CROSS_VAL_PERCENT,
                0,
            )
        ]
    if split_column == "split_artist":
        return [
            _Stratum("artists", catalog.names(class_name="art"), by_artist=True),
            _Stratum("photos", catalog.names(class_name="photo")),
        ]
    raise UsageError(f"{split_column} is none of {SPLIT_COLUMNS}")


def _assign_sampling_keys(images_df: DataFrame, spec: _Stratum, seed: int) -> DataFrame:
    source = F.col("source_dataset")
    keys_df = images_df.filter(source.isin(spec.sources)).select(
        translate(source, spec.strata).cast("string").alias("stratum"),
        *spec.ticket(seed),
    )
    return keys_df.distinct() if spec.by_artist else keys_df


def _find_split_cutoffs(
    images_df: DataFrame, specs: Sequence[_Stratum], seed: int
) -> dict[str, list[tuple[str, Column]]]:
    """Find each stratum's highest sampling key for test and for val, where one exists."""
    keys_df = union_all(_assign_sampling_keys(images_df, spec, seed) for spec in specs)
    max_strata = sum(len(spec.sources) for spec in specs)
    sizes = dict(
        collect_bounded(keys_df.groupBy("stratum").count(), max_strata, "strata")
    )

    cutoff_ranks = {}
    for spec in specs:
        stratum_sizes = {
            stratum: sizes.get(stratum, 0) for stratum in spec.strata.values()
        }
        held_out_counts = apportion(spec.held_out_percent, stratum_sizes)
        test_counts = apportion(spec.test_percent, held_out_counts)
        cutoff_ranks |= {
            stratum: {"test": test_counts[stratum], "val": held_out_counts[stratum]}
            for stratum in stratum_sizes
        }

    cutoff_filters = {
        stratum: F.expr(
            " OR ".join(
                f"{rank} BETWEEN before + 1 AND place" for rank in ranks.values()
            )
        )
        for stratum, ranks in cutoff_ranks.items()
    }
    cutoffs_df = rank_bucketed_rows(
        bucket_by_hash(keys_df, "draw"),
        ["stratum"],
        ["draw", "holder"],
        wanted=translate(F.col("stratum"), cutoff_filters, False),
        catalog_sized=True,
    )
    cutoff_keys = {
        (row.stratum, row.place): F.struct(
            F.lit(row.draw).cast("bigint").alias("draw"),
            F.lit(row.holder).alias("holder"),
        )
        for row in collect_bounded(cutoffs_df, 2 * max_strata, "cuts")
    }
    return {
        stratum: [
            (name, cutoff_keys[stratum, rank]) for name, rank in ranks.items() if rank
        ]
        for stratum, ranks in cutoff_ranks.items()
    }
