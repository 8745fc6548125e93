"""Exact classification metrics for many groups at once, regardless of group size.

ROC AUC is the fraction of positive-negative pairs in which the positive scores higher (a "win"),
with ties counting half. Adjacent score ranges can be merged from their aggregates alone: every
positive in the upper range outranks every negative in the lower one. So rows are aggregated by
distinct score, then into evenly sized ranges, then by group, and no task ever sorts a whole group.

Arguments named `truth`, `predicted` and `score` are SQL expressions over the rows.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellscope.functions.scores import cross_entropy, argmax_class
from tellscope.study import CONFUSION_COUNTS

# The AUC estimate compares this many quantiles per class, each with a relative rank error of up to
# 1/_RANK_ACCURACY. Its error is at most 1/_QUANTILES + 2/_RANK_ACCURACY, which is below 0.01.
_QUANTILES = 128
_RANK_ACCURACY = 2000


def confusion_counts(truth: str, predicted: str) -> list[Column]:
    """Return the tn, fp, fn and tp aggregates for two 0/1 expressions, ignoring other values."""
    cells = zip(CONFUSION_COUNTS, [(0, 0), (0, 1), (1, 0), (1, 1)])
    return [
        F.expr(f"count_if({truth} = {actual} AND {predicted} = {prediction}) AS {name}")
        for name, (actual, prediction) in cells
    ]


def class_scores(tp: str = "tp", fp: str = "fp", fn: str = "fn") -> dict[str, str]:
    """Return SQL for one class's precision, recall and F1, treating 0/0 as 0."""
    ratios = {
        "precision": f"{tp}, {tp} + {fp}",
        "recall": f"{tp}, {tp} + {fn}",
        "f1": f"2 * {tp}, 2 * {tp} + {fp} + {fn}",
    }
    return {name: f"coalesce(try_divide({ratio}), 0)" for name, ratio in ratios.items()}


def metrics_of_counts(
    tn: str = "tn", fp: str = "fp", fn: str = "fn", tp: str = "tp"
) -> dict[str, str]:
    """Return SQL for accuracy and for macro averages over classes seen in labels or predictions."""
    positive = class_scores(tp, fp, fn)
    negative = class_scores(tn, fn, fp)
    class_count_sql = f"(int({tp} + {fp} + {fn} > 0) + int({tn} + {fp} + {fn} > 0))"
    macro_metrics = {
        f"{m}_macro": f"({positive[m]} + {negative[m]}) / {class_count_sql}"
        for m in positive
    }
    return {"accuracy": f"({tn} + {tp}) / ({tn} + {fp} + {fn} + {tp})", **macro_metrics}


def binary_metrics(
    rows: DataFrame,
    keys: Sequence[str],
    truth: str,
    predicted: str,
    score: str,
    **mean_columns: Column,
) -> DataFrame:
    """Compute `size`, confusion counts, `METRICS` and the mean of each of `mean_columns` per group.

    Labels and predictions must be 0 or 1, and scores numeric. `auc` is null unless both classes
    are present.
    """
    sum_columns = [*CONFUSION_COUNTS, *mean_columns]
    scores_df = (
        rows.groupBy(*keys, F.expr(f"{score} AS score"))
        .agg(
            *confusion_counts(truth, predicted),
            *[F.sum(c).alias(n) for n, c in mean_columns.items()],
        )
        .selectExpr("*", "double(fn + tp) * (tn + fp) / 2 AS wins")
    )
    return _merge_score_ranges(
        _aggregate_score_ranges(scores_df, keys, sum_columns), keys, sum_columns
    ).selectExpr(
        *keys,
        *CONFUSION_COUNTS,
        "tn + fp + fn + tp AS size",
        "try_divide(wins, double(fn + tp) * (tn + fp)) AS auc",
        *[f"{formula} AS {name}" for name, formula in metrics_of_counts().items()],
        *[f"{name} / (tn + fp + fn + tp) AS {name}" for name in mean_columns],
    )


def logit_metrics(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `binary_metrics` from `label` and `logit`, predicting art when logit >= 0."""
    loss = cross_entropy("logit", "label")
    return binary_metrics(rows, keys, "label", "int(logit >= 0)", "logit", loss=loss)


def filter_valid_class_scores(
    rows: DataFrame, truth: str, classes: Sequence[str]
) -> DataFrame:
    """Keep rows with a known class and a valid probability per class, for `multiclass_metrics`."""
    return (
        rows.filter(F.expr(truth).isin(*classes))
        .filter(f"size(probabilities) = {len(classes)}")
        .filter("forall(probabilities, p -> p >= 0 AND p <= 1)")
        .withColumns({"truth": F.expr(truth), "classes": F.lit(list(classes))})
    )


def multiclass_metrics(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `size` and `METRICS` per group from `truth`, `classes` and `probabilities`.

    `auc` is the mean one-vs-rest AUC, or the second class's AUC if there are two classes. It is
    null unless every class occurs in `truth`.
    """
    per_class_df = binary_metrics(
        _one_versus_rest(rows),
        [*keys, "position"],
        "is_truth",
        "is_predicted",
        "probability",
    )
    macro_metrics = [
        F.expr(f"avg(if(tp + fp + fn > 0, {formula}, NULL)) AS {name}_macro")
        for name, formula in class_scores().items()
    ]
    auc_sql = "if(count(*) = 2, max_by(auc, position), avg(auc))"
    return per_class_df.groupBy(*keys).agg(
        F.expr("max(size) AS size"),
        F.expr("sum(tp) / max(size) AS accuracy"),
        F.expr(f"if(count(auc) = count(*), {auc_sql}, NULL) AS auc"),
        *macro_metrics,
    )


def class_report(rows: DataFrame, keys: Sequence[str], num_classes: int) -> DataFrame:
    """Return the confusion matrix row, support, precision, recall and F1 for each `class`.

    Expects the same input columns as `multiclass_metrics`.
    """
    confusion_row_sql = ", ".join(
        f"count_if(is_truth = 1 AND predicted = classes[{i}])"
        for i in range(num_classes)
    )
    return (
        _one_versus_rest(rows)
        .groupBy(*keys, F.expr("classes[position] AS class"))
        .agg(
            *confusion_counts("is_truth", "is_predicted"),
            F.expr(f"array({confusion_row_sql}) AS predicted_as"),
        )
        .selectExpr(
            *keys,
            "class",
            "fn + tp AS support",
            "predicted_as",
            *[f"{formula} AS class_{name}" for name, formula in class_scores().items()],
        )
    )


def estimate_auc(
    rows: DataFrame, keys: Sequence[str], truth: str, score: str
) -> DataFrame:
    """Compute `positives`, `negatives` and `auc_estimate` per group in one scan with bounded state.

    Each class's scores are approximated by evenly spaced quantiles. The quantile error is in rank
    rather than value, so the estimate holds however tightly the scores cluster.
    """
    percentiles_sql = ", ".join(f"{(i + 0.5) / _QUANTILES}D" for i in range(_QUANTILES))

    def build_quantiles_sql(label: int) -> str:
        class_score_sql = f"if({truth} = {label}, {score}, NULL)"
        return f"percentile_approx({class_score_sql}, array({percentiles_sql}), {_RANK_ACCURACY})"

    # Each positive appears twice in the sorted array, before and after tied negatives. Their rank
    # sum, minus the positives' own contribution, is then twice the wins plus the ties.
    tagged_sql = ", ".join(
        f"transform({column}, q -> struct(q AS score, {tag} AS tag))"
        for column, tag in (("high", -1), ("low", 0), ("high", 1))
    )
    ranks_sql = (
        f"transform(sort_array(concat({tagged_sql})), (q, at) -> at * abs(q.tag))"
    )
    rank_sum_offset = _QUANTILES * (2 * _QUANTILES - 1)
    auc_sql = f"(reduce({ranks_sql}, 0, (a, b) -> a + b) - {rank_sum_offset}) / {2 * _QUANTILES**2}"
    quantiles_df = rows.groupBy(*keys).agg(
        F.expr(f"count_if({truth} = 1) AS positives"),
        F.expr(f"count_if({truth} = 0) AS negatives"),
        F.expr(f"{build_quantiles_sql(1)} AS high"),
        F.expr(f"{build_quantiles_sql(0)} AS low"),
    )
    return quantiles_df.selectExpr(
        *keys, "positives", "negatives", f"{auc_sql} AS auc_estimate"
    )


def _aggregate_score_ranges(
    scores_df: DataFrame, keys: Sequence[str], sum_columns: Sequence[str]
) -> DataFrame:
    """Range-partition and sort the distinct scores, then aggregate by key within each Arrow batch.

    A window function could do the same, but would shuffle all scores again.
    """
    columns, keys = scores_df.columns, list(keys)
    aggregations = [
        ("score", "min"),
        ("below", "min"),
        *((name, "sum") for name in ("wins", *sum_columns)),
    ]

    def aggregate_batches(batches):
        for batch in batches:
            tn, fp, fn, tp, wins = (
                batch[n].to_numpy() * 1.0 for n in (*CONFUSION_COUNTS, "wins")
            )
            negatives_below = (tn + fp).cumsum() - tn - fp
            table = (
                pa.table(batch)
                .drop_columns("wins")
                .append_column("below", [negatives_below])
            )
            table = table.append_column("wins", [wins + (fn + tp) * negatives_below])
            merged = table.group_by(keys, use_threads=False).aggregate(aggregations)
            merged = merged.rename_columns(
                {f"{name}_{agg_func}": name for name, agg_func in aggregations}
            )
            # `below` accumulates from the start of the batch, so subtract earlier keys' negatives.
            fn, tp, wins, negatives_below = (
                merged[n].to_numpy() for n in ("fn", "tp", "wins", "below")
            )
            merged = merged.drop_columns("wins").append_column(
                "wins", [wins - (fn + tp) * negatives_below]
            )
            yield from merged.select(columns).to_batches()

    sorted_df = scores_df.repartitionByRange(*keys, "score").sortWithinPartitions(
        *keys, "score"
    )
    return sorted_df.mapInArrow(aggregate_batches, scores_df.schema)


def _merge_score_ranges(
    ranges_df: DataFrame, keys: Sequence[str], sum_columns: Sequence[str]
) -> DataFrame:
    """Merge each key's non-overlapping score ranges into a single row."""
    cumulative_window = (
        f"PARTITION BY {', '.join(keys)} ORDER BY score ROWS UNBOUNDED PRECEDING"
    )
    return (
        ranges_df.selectExpr(
            "*", f"sum(tn + fp) OVER ({cumulative_window}) - tn - fp AS negatives_below"
        )
        .groupBy(*keys)
        .agg(
            F.expr("min(score) AS score"),
            F.expr("sum(wins + double(fn + tp) * negatives_below) AS wins"),
            *[F.expr(f"sum({name}) AS {name}") for name in sum_columns],
        )
    )


def _one_versus_rest(rows: DataFrame) -> DataFrame:
    return (
        rows.withColumn("predicted", argmax_class("probabilities", F.col("classes")))
        .selectExpr("*", "posexplode(probabilities) AS (position, probability)")
        .selectExpr(
            "*",
            "int(truth = classes[position]) AS is_truth",
            "int(predicted = classes[position]) AS is_predicted",
        )
    )
