"""DuckDB SQL for the expected results of the queries on model scores and training logs."""

from tellscope.queries.shared_sql import (
    EARLY_STOPPING_EPOCHS,
    LATEST_EPOCHS,
    NUMBERED_MANIFEST,
    USABLE_SCORES,
    macro_metrics_sql,
    roc_auc_sql,
)

PREDICTION_ROWS = f"""
SELECT image_path, label, if(label = 1, 'art', 'photo') AS class_name, source_dataset, experiment,
       split_column, label AS y_true, guess AS y_pred, 1 / (1 + exp(-z)) AS y_proba_art
FROM {USABLE_SCORES}
LEFT JOIN (SELECT file_path, first(source_dataset ORDER BY row_index) AS source_dataset
           FROM {NUMBERED_MANIFEST} GROUP BY ALL) ON file_path = image_path
WHERE phase = 'test'
"""

EPOCH_METRICS = f"""
WITH scores AS {USABLE_SCORES}, val AS (FROM scores WHERE phase = 'val')
SELECT experiment, epoch, size AS val_size, train_loss, val_loss, accuracy AS val_accuracy,
       auc AS val_auc, precision_macro AS val_precision_macro, recall_macro AS val_recall_macro,
       f1_macro AS val_f1_macro
FROM {macro_metrics_sql("val", "experiment, epoch", "label", "guess")}
JOIN {roc_auc_sql("val", "experiment, epoch", "label = 1", "z")} USING (experiment, epoch)
JOIN (SELECT experiment, epoch, avg(loss) FILTER (phase = 'train') AS train_loss,
             avg(loss) FILTER (phase = 'val') AS val_loss
      FROM scores GROUP BY ALL) USING (experiment, epoch)
"""

RECORD_SCORED_RUNS = f"""
WITH tested AS (FROM {USABLE_SCORES} WHERE phase = 'test'), epochs AS ({EPOCH_METRICS})
SELECT experiment, true AS replaced, 1::BIGINT AS result_rows,
       (SELECT count(*) FROM epochs WHERE experiment = t.experiment) AS history_rows,
       size AS prediction_rows,
       (SELECT first(epoch ORDER BY val_auc DESC, epoch) FROM epochs
        WHERE experiment = t.experiment AND val_auc IS NOT NULL) AS best_epoch,
       accuracy, auc
FROM {macro_metrics_sql("tested", "experiment", "label", "guess")} AS t
JOIN {roc_auc_sql("tested", "experiment", "label = 1", "z")} USING (experiment)
UNION ALL
SELECT experiment, false, count(*) FILTER (kind = 'result'), count(*) FILTER (kind = 'epoch'),
       count(*) FILTER (kind = 'prediction'), NULL, NULL, NULL
FROM (SELECT experiment, 'result' AS kind FROM experiment_results
      UNION ALL SELECT experiment, 'epoch' FROM epoch_history
      UNION ALL SELECT experiment, 'prediction' FROM predictions)
WHERE experiment NOT IN (SELECT experiment FROM tested) GROUP BY experiment
"""

EARLY_STOPPING_TRACE = f"""
SELECT experiment, epoch, val_auc,
       max(val_auc) FILTER (isfinite(val_auc)) OVER (PARTITION BY experiment ORDER BY epoch)
           AS best_val_auc,
       improved, patience, patience = 3 AS stops
FROM {EARLY_STOPPING_EPOCHS} WHERE epoch <= coalesce(stop_epoch, epoch)
"""

BEST_CHECKPOINTS = f"""
WITH epochs AS {EARLY_STOPPING_EPOCHS},
runs AS (SELECT experiment, count(*)::INT AS epochs_run, stop_epoch,
                max(epoch) FILTER (improved) AS best_epoch
         FROM epochs WHERE epoch <= coalesce(stop_epoch, epoch) GROUP BY ALL)
SELECT runs.*, val_auc, val_loss, val_accuracy
FROM runs LEFT JOIN epochs ON runs.experiment = epochs.experiment AND best_epoch = epoch
"""

LEARNING_CURVES = f"""
SELECT experiment,
       CASE experiment WHEN 'cnn_scratch_random' THEN 'Random split'
                       WHEN 'cnn_scratch_cross_a' THEN 'Cross-dataset A'
                       WHEN 'cnn_scratch_cross_b' THEN 'Cross-dataset B'
                       WHEN 'cnn_scratch_artist' THEN 'Artist-disjoint'
                       ELSE experiment END AS experiment_label,
       list(epoch ORDER BY epoch) AS epochs, list(val_auc ORDER BY epoch) AS val_auc_curve,
       list(val_loss ORDER BY epoch) AS val_loss_curve
FROM {LATEST_EPOCHS} GROUP BY experiment
"""
