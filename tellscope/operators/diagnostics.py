"""Model diagnostics: AUC significance, calibration and thresholds, and misclassified images.

All results are exact. Rows are first aggregated to each experiment's distinct scores, and running
totals are then computed in slices, so no task holds an entire experiment.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellscope.operators.joins import join_lookup
from tellscope.operators.predictions import VALID_PREDICTION_FILTER
from tellscope.operators.ranking import running_totals
from tellscope.runtime import materialize
from tellscope.study import CROSS_SPLITS, EXPERIMENT_PREFIXES, ORIGINAL, STANDARDIZED

# Two-sided critical value of the standard normal distribution at the 5% significance level.
CRITICAL_Z = 1.96
CALIBRATION_BINS = 10

_VALID_SCORE_FILTER = "y_true IN (0, 1) AND y_proba_art >= 0 AND y_proba_art <= 1"


def compute_auc_significance(predictions: DataFrame) -> DataFrame:
    """Compute each experiment's ROC AUC and its standard error, following DeLong et al. (1988).

    Images are deduplicated by keeping the highest score, and an experiment needs two per class.
    `signal` is `above_chance`, `inverted` or `chance`. An experiment on standardized images is also
    compared with its counterpart on the originals, paired by image. `auc_change` and `change_error`
    are null for other experiments, or if either class has fewer than two shared images.
    """
    deduplicated_df = materialize(
        predictions.filter(_VALID_SCORE_FILTER)
        .groupBy("experiment", "image_path")
        .agg(F.expr("max(struct(y_proba_art AS score, y_true)) AS kept"))
        .select("experiment", "image_path", "kept.*")
    )
    signal = f"""CASE WHEN auc - 0.5D > {CRITICAL_Z}D * auc_error THEN 'above_chance'
                      WHEN 0.5D - auc > {CRITICAL_Z}D * auc_error THEN 'inverted'
                      ELSE 'chance' END"""
    auc_df = _compute_auc_stats(deduplicated_df).withColumn("signal", F.expr(signal))
    return auc_df.join(_compute_auc_differences(deduplicated_df), "experiment", "left")


def compute_calibration(predictions: DataFrame) -> DataFrame:
    """Compute calibration metrics and the most accurate decision threshold for each experiment.

    Scores at or above a threshold are classified as art. `best_threshold` is the lowest observed
    score that achieves `best_accuracy`, or null if only classifying every image as a photo does.
    `calibration_error` is the expected calibration error: the mean score-label gap over score bins.
    """
    scores_df = predictions.filter(_VALID_SCORE_FILTER).withColumnRenamed(
        "y_proba_art", "score"
    )
    bin_index = F.expr(
        f"least(floor({CALIBRATION_BINS} * score), {CALIBRATION_BINS - 1})"
    )
    num_correct_sql = "photo_before + art_total - art_before"
    bins = _count_by_score(scores_df, ["experiment"]).groupBy("experiment", bin_index)
    sum_terms = {
        "photos": "photo",
        "test_size": "art + photo",
        "hits_at_half": "if(score >= 0.5D, art, photo)",
        "squares": "art * (1 - score) * (1 - score) + photo * score * score",
        "gap": "(art + photo) * score - art",
    }
    totals_df = (
        bins.agg(
            F.expr(
                f"max(struct({num_correct_sql} AS hits, -score AS lowness, score)) AS best"
            ),
            *[
                F.expr(f"abs(sum({term})) AS {name}")
                for name, term in sum_terms.items()
            ],
        )
        .groupBy("experiment")
        .agg(
            F.max("best").alias("best"),
            *[F.sum(name).alias(name) for name in sum_terms],
        )
    )
    return totals_df.selectExpr(
        "experiment",
        "test_size",
        "hits_at_half / test_size AS accuracy_at_half",
        "greatest(best.hits, photos) / test_size AS best_accuracy",
        "if(best.hits >= photos, best.score, NULL) AS best_threshold",
        "squares / test_size AS brier_score",
        "gap / test_size AS calibration_error",
    )


def find_misclassified(predictions: DataFrame) -> DataFrame:
    """Return each misclassified image with the experiment that made the most confident error.

    Rows include how many experiments tested and misclassified the image: `cross` for those not
    trained on its source, `closed` for the rest. An image with two true labels has a row for each.
    """
    is_cross = f"coalesce(split_column IN {CROSS_SPLITS}, false)"
    flags = {
        f"{split_type}_{metric}": f"{condition} AND {outcome}"
        for split_type, condition in [
            ("closed", f"NOT {is_cross}"),
            ("cross", is_cross),
        ]
        for metric, outcome in [("tests", "true"), ("errors", "y_true != y_pred")]
    }
    error_sql = "struct(if(y_true = 1, 1, -1) * y_proba_art AS nearness, experiment, y_proba_art)"
    return (
        predictions.filter(VALID_PREDICTION_FILTER)
        .groupBy("image_path", "y_true", "experiment")
        .agg(
            *[F.expr(f"bool_or({flag}) AS {name}") for name, flag in flags.items()],
            F.expr("min(if(y_pred = 0, y_proba_art, NULL)) AS lowest"),
            F.expr("max(if(y_pred = 1, y_proba_art, NULL)) AS highest"),
        )
        .withColumn("y_proba_art", F.expr("if(y_true = 1, lowest, highest)"))
        .groupBy("image_path", "y_true")
        .agg(
            *[F.count_if(name).alias(name) for name in flags],
            F.expr(f"min({error_sql}) FILTER (WHERE y_proba_art IS NOT NULL) AS worst"),
        )
        .filter("worst IS NOT NULL")
        .selectExpr(
            "* EXCEPT (worst)",
            "worst.y_proba_art AS worst_probability",
            "worst.experiment AS worst_experiment",
        )
    )


def _count_by_score(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count `art` and `photo` rows for each distinct `score` and add their running totals."""
    counts_df = scores_df.groupBy(*group_cols, "score").agg(
        F.expr("count_if(y_true = 1) AS art"), F.expr("count_if(y_true = 0) AS photo")
    )
    return running_totals(counts_df, group_cols, "score", ["art", "photo"])


def _with_concordant_pairs(
    scores_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Extend `_count_by_score` with concordant pairs per image of each class; ties count half."""
    return _count_by_score(scores_df, group_cols).withColumns(
        {
            "art_wins": F.expr("photo_before + photo / 2"),
            "photo_wins": F.expr("art_total - art_before - art / 2"),
        }
    )


def _compute_auc_stats(scores_df: DataFrame) -> DataFrame:
    totals_df = (
        _with_concordant_pairs(scores_df, ["experiment"])
        .filter("least(art_total, photo_total) >= 2")
        .groupBy("experiment", "art_total", "photo_total")
        .agg(
            F.expr("sum(art * art_wins) AS wins"),
            F.expr("sum(art * art_wins * art_wins) AS art_squares"),
            F.expr("sum(photo * photo_wins * photo_wins) AS photo_squares"),
        )
    )
    variance_sql = " + ".join(
        f"greatest(0, {label}_total * {label}_squares - wins * wins) / ({label}_total - 1)"
        for label in ("art", "photo")
    )
    return totals_df.selectExpr(
        "experiment",
        "art_total + photo_total AS images",
        "wins / (double(art_total) * photo_total) AS auc",
        f"sqrt({variance_sql}) / (double(art_total) * photo_total) AS auc_error",
    )


def _compute_auc_differences(scores_df: DataFrame) -> DataFrame:
    standardized_prefix = EXPERIMENT_PREFIXES[STANDARDIZED]
    original_prefix = EXPERIMENT_PREFIXES[ORIGINAL]
    image_keys = ["experiment", "image_path", "y_true"]
    original_df = scores_df.filter(
        F.col("experiment").startswith(original_prefix)
    ).selectExpr(
        f"'{standardized_prefix}' || substring(experiment, {len(original_prefix) + 1}) AS experiment",
        *image_keys[1:],
        "score AS original",
    )
    paired_df = scores_df.filter(
        F.col("experiment").startswith(standardized_prefix)
    ).join(original_df, image_keys)
    unpivot_sql = "stack(2, 1, score, -1, original) AS (sign, score)"
    unpivoted_df = materialize(paired_df.selectExpr(*image_keys, unpivot_sql))
    score_keys = ["experiment", "sign", "score"]
    placements_df = (
        _with_concordant_pairs(unpivoted_df, score_keys[:2])
        .filter("least(art_total, photo_total) >= 2")
        .selectExpr(
            *score_keys,
            "art_wins / photo_total AS of_art",
            "photo_wins / art_total AS of_photo",
        )
    )
    change_by_label = {label: f"if(y_true = {label}, change, NULL)" for label in (0, 1)}
    variance_sql = " + ".join(
        f"var_samp({expr}) / count({expr})" for expr in change_by_label.values()
    )
    return (
        join_lookup(unpivoted_df, placements_df, score_keys, "inner")
        .groupBy(*image_keys)
        .agg(F.expr("sum(sign * if(y_true = 1, of_art, of_photo)) AS change"))
        .groupBy("experiment")
        .agg(
            F.expr(f"avg({change_by_label[1]}) AS auc_change"),
            F.expr(f"sqrt({variance_sql}) AS change_error"),
        )
    )
