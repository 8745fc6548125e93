"""DuckDB reference SQL for the prediction evaluation queries."""

from tellscope.queries.shared_sql import (
    confusion_counts_sql,
    macro_metrics_sql,
    roc_auc_sql,
    nan_to_null,
)

_VALID_PREDICTION_FILTER = (
    "y_true IN (0, 1) AND y_pred IN (0, 1) AND y_proba_art BETWEEN 0 AND 1"
)
_VALID_PREDICTION_FILTER += " AND NOT isnan(y_proba_art)"
_CROSS_SPLIT_FILTER = "split_column IN ('split_cross_a', 'split_cross_b')"

_SOURCES = ["gallery", "scenery", "snapshots", "stylebook"]
_CLASSIFIER_KEYS = "study_id, dataset_version"
_SOURCE_PREDICTIONS_CTE = f"""
guesses AS (
    SELECT *, {_SOURCES}[list_position(probabilities, list_max(probabilities))] AS guess
    FROM source_scores
    WHERE source_dataset IN {_SOURCES} AND len(probabilities) = 4
      AND len([p FOR p IN probabilities IF p BETWEEN 0 AND 1]) = 4),
by_class AS (SELECT *, unnest({_SOURCES}) AS class, unnest(probabilities) AS p FROM guesses)"""

EVALUATION_PRECONDITIONS = f"""
SELECT experiment, count(*) AS row_count, count(*) FILTER (usable IS NOT TRUE) AS unusable_rows,
       count(*) FILTER (usable AND y_true = 0) AS photo_rows,
       count(*) FILTER (usable AND y_true = 1) AS art_rows,
       ['no_samples', 'one_class', 'ok'][1 + count(DISTINCT y_true) FILTER (usable)] AS status
FROM (SELECT *, {_VALID_PREDICTION_FILTER} AS usable FROM predictions) GROUP BY experiment
"""

EVALUATE_PREDICTIONS = f"""
WITH usable AS (FROM predictions WHERE {_VALID_PREDICTION_FILTER})
SELECT experiment, size AS test_size, accuracy, auc, precision_macro, recall_macro, f1_macro,
       tn, fp, fn, tp
FROM {macro_metrics_sql("usable", "experiment", "y_true", "y_pred")}
JOIN {roc_auc_sql("usable", "experiment", "y_true = 1", "y_proba_art")} USING (experiment)
JOIN (SELECT experiment, {confusion_counts_sql("y_true", "y_pred")} FROM usable GROUP BY ALL)
    USING (experiment)
"""

CONFUSION_MATRICES = """
SELECT experiment, ['photo', 'art'][cell // 2 + 1] AS true_class,
       ['photo', 'art'][(cell & 1) + 1] AS predicted_class,
       count(*) FILTER (y_true = cell // 2 AND y_pred = (cell & 1)) AS image_count,
       max(image_count) OVER () AS max_count
FROM (SELECT *, unnest([0, 1, 2, 3]) AS cell FROM predictions) GROUP BY experiment, cell
"""

INVERSION_CHECK = f"""
WITH usable AS (FROM predictions WHERE {_VALID_PREDICTION_FILTER} AND {_CROSS_SPLIT_FILTER})
SELECT experiment, a.accuracy AS original_accuracy, b.auc AS original_auc,
       a.f1_macro AS original_f1_macro, c.accuracy AS inverted_accuracy, d.auc AS inverted_auc,
       c.f1_macro AS inverted_f1_macro
FROM {macro_metrics_sql("usable", "experiment", "y_true", "y_pred")} AS a
JOIN {roc_auc_sql("usable", "experiment", "y_true = 1", "y_proba_art")} AS b USING (experiment)
JOIN {macro_metrics_sql("usable", "experiment", "y_true", "1 - y_pred")} AS c USING (experiment)
JOIN {roc_auc_sql("usable", "experiment", "y_true = 1", "-y_proba_art")} AS d USING (experiment)
"""

PER_SOURCE_BREAKDOWN = f"""
SELECT experiment, source_dataset, class_name, avg(if(y_true = y_pred, 1, 0)) AS accuracy,
       avg({nan_to_null("y_proba_art")}) AS mean_probability_art, count(*) AS image_count
FROM predictions WHERE {_CROSS_SPLIT_FILTER} AND source_dataset IS NOT NULL AND class_name IS NOT NULL
GROUP BY ALL
"""

INFERENCE_EXAMPLES = f"""
SELECT experiment, class_name,
       (row_number() OVER (PARTITION BY experiment, class_name ORDER BY image_path))::INT AS place,
       image_path, max({nan_to_null("y_proba_art")}) AS probability_art,
       CASE WHEN probability_art >= 0.5 THEN 'art' WHEN probability_art < 0.5 THEN 'photo' END
           AS predicted_class
FROM predictions WHERE class_name IS NOT NULL
GROUP BY experiment, class_name, image_path QUALIFY place <= 3
"""

UPSERT_PREDICTIONS = """
(FROM predictions WHERE experiment NOT IN (SELECT experiment FROM prediction_batches))
UNION ALL BY NAME
(FROM prediction_batches QUALIFY batch_id = max(batch_id) OVER (PARTITION BY experiment))
"""

EVALUATE_SOURCE_SCORES = f"""
WITH {_SOURCE_PREDICTIONS_CTE}
SELECT {_CLASSIFIER_KEYS}, size AS test_size, accuracy, auc, precision_macro, recall_macro, f1_macro
FROM {macro_metrics_sql("guesses", _CLASSIFIER_KEYS, "source_dataset", "guess")}
JOIN (SELECT {_CLASSIFIER_KEYS}, if(count(auc) = 4, avg(auc), NULL) AS auc
      FROM {roc_auc_sql("by_class", f"{_CLASSIFIER_KEYS}, class", "source_dataset = class", "p")}
      GROUP BY ALL) USING ({_CLASSIFIER_KEYS})
"""

_CONFUSION_ROW = ", ".join(
    f"count(*) FILTER (source_dataset = class AND guess = '{source}')"
    for source in _SOURCES
)

SOURCE_CLASS_REPORT = f"""
WITH {_SOURCE_PREDICTIONS_CTE}
SELECT {_CLASSIFIER_KEYS}, class AS source_dataset, support, predicted_as,
       if(hits = 0, 0, hits / guessed) AS class_precision,
       if(hits = 0, 0, hits / support) AS class_recall,
       if(hits = 0, 0, 2 / (1 / class_precision + 1 / class_recall)) AS class_f1
FROM (SELECT {_CLASSIFIER_KEYS}, class, count(*) FILTER (source_dataset = class) AS support,
             count(*) FILTER (guess = class) AS guessed, [{_CONFUSION_ROW}] AS predicted_as,
             count(*) FILTER (source_dataset = class AND guess = class) AS hits
      FROM by_class GROUP BY ALL)
"""

LATEST_SAVE_METRICS = f"""
WITH predictions AS (FROM prediction_batches QUALIFY batch_id = max(batch_id) OVER ())
FROM ({EVALUATE_PREDICTIONS})
"""

_SCORED_CTE = """scored AS (
    SELECT experiment, image_path, y_true, y_proba_art AS score FROM predictions
    WHERE y_true IN (0, 1) AND y_proba_art BETWEEN 0 AND 1 AND NOT isnan(y_proba_art))"""


def _placement_value_sql(score_column: str) -> str:
    """Return SQL for the DeLong placement value of image `a`.

    This is the fraction of its pairs with opposite-class images `b` in which the art image
    scores higher. Ties count as 0.5.
    """
    return f"avg((1 + sign(a.{score_column} - b.{score_column}) * (a.y_true - b.y_true)) / 2)"


def _mean_and_standard_error_sql(relation: str, value_expr: str) -> str:
    """Return a subquery for the mean and standard error of a per-image value by experiment.

    The mean is taken over art images; the standard error combines both classes.
    """
    return f"""(
    SELECT experiment, count(*) AS size, avg(value) FILTER (y_true = 1) AS mean,
           sqrt(var_samp(value) FILTER (y_true = 1) / sum(y_true)
                + var_samp(value) FILTER (y_true = 0) / sum(1 - y_true)) AS error
    FROM (SELECT experiment, a.image_path, a.y_true, {value_expr} AS value
          FROM {relation} AS a JOIN {relation} AS b USING (experiment)
          WHERE a.y_true <> b.y_true GROUP BY ALL)
    GROUP BY experiment HAVING least(sum(y_true), sum(1 - y_true)) >= 2)"""


RESULT_SIGNIFICANCE = f"""
WITH {_SCORED_CTE},
kept AS (
    FROM scored QUALIFY row_number() OVER (
        PARTITION BY experiment, image_path ORDER BY score DESC, y_true DESC) = 1),
shared AS (
    SELECT new.*, old.score AS original FROM kept AS new JOIN kept AS old USING (image_path, y_true)
    WHERE starts_with(new.experiment, 'cnn_std_')
      AND old.experiment = 'cnn_scratch_' || new.experiment[9:])
SELECT experiment, own.size AS images, own.mean AS auc, own.error AS auc_error,
       CASE WHEN auc - 0.5 > 1.96 * auc_error THEN 'above_chance'
            WHEN 0.5 - auc > 1.96 * auc_error THEN 'inverted' ELSE 'chance' END AS signal,
       change.mean AS auc_change, change.error AS change_error
FROM {_mean_and_standard_error_sql("kept", _placement_value_sql("score"))} AS own
LEFT JOIN {_mean_and_standard_error_sql("shared", _placement_value_sql("score") + " - " + _placement_value_sql("original"))}
    AS change USING (experiment)
"""

THRESHOLD_CALIBRATION = f"""
WITH {_SCORED_CTE},
thresholds AS (
    SELECT experiment, threshold, avg(((score >= threshold) = (y_true = 1))::INTEGER) AS accuracy
    FROM (SELECT DISTINCT experiment, unnest([score, 2]) AS threshold FROM scored)
    JOIN scored USING (experiment) GROUP BY ALL),
best AS (
    FROM thresholds
    QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY accuracy DESC, threshold) = 1),
gaps AS (
    SELECT experiment, sum(abs(gap)) AS gap
    FROM (SELECT experiment, sum(score) - sum(y_true) AS gap FROM scored
          GROUP BY experiment, least(floor(10 * score), 9)) GROUP BY experiment)
SELECT experiment, count(*) AS test_size,
       avg(((score >= 0.5) = (y_true = 1))::INTEGER) AS accuracy_at_half,
       max(accuracy) AS best_accuracy, nullif(max(threshold), 2) AS best_threshold,
       avg((score - y_true) ** 2) AS brier_score, max(gap) / count(*) AS calibration_error
FROM scored JOIN best USING (experiment) JOIN gaps USING (experiment) GROUP BY experiment
"""

MISCLASSIFIED_IMAGES = f"""
SELECT image_path, y_true,
       count(DISTINCT experiment) FILTER (NOT is_cross) AS closed_tests,
       count(DISTINCT experiment) FILTER (NOT is_cross AND wrong) AS closed_errors,
       count(DISTINCT experiment) FILTER (is_cross) AS cross_tests,
       count(DISTINCT experiment) FILTER (is_cross AND wrong) AS cross_errors,
       first(y_proba_art ORDER BY nearness) FILTER (wrong) AS worst_probability,
       first(experiment ORDER BY nearness, experiment) FILTER (wrong) AS worst_experiment
FROM (SELECT *, {_CROSS_SPLIT_FILTER} AS is_cross, y_true <> y_pred AS wrong,
             if(y_true = 1, y_proba_art, -y_proba_art) AS nearness
      FROM predictions WHERE {_VALID_PREDICTION_FILTER})
GROUP BY image_path, y_true HAVING bool_or(wrong)
"""
