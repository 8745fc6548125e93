"""DuckDB reference SQL for the report queries."""

from tellscope.queries.shared_sql import (
    LATEST_EPOCHS,
    confusion_counts_sql,
    nan_to_null,
)

_VERSION = "if(starts_with(experiment, 'cnn_std_'), 'standardized', 'original') AS dataset_version"

_RESULTS = f"""(
    SELECT row_index, study_id, experiment, split_column, {_VERSION},
           {nan_to_null("accuracy")} AS accuracy, {nan_to_null("auc")} AS auc,
           {nan_to_null("f1_macro")} AS f1_macro
    FROM experiment_results)"""

STUDY_REPORT = f"""
SELECT experiment, {_VERSION}, accuracy, auc, coalesce(epochs, 0) AS epochs, best_val_auc,
       best_val_auc - auc AS val_test_gap, coalesce(tn, 0) AS tn, coalesce(fp, 0) AS fp,
       coalesce(fn, 0) AS fn, coalesce(tp, 0) AS tp
FROM (SELECT experiment, avg(accuracy) AS accuracy, avg(auc) AS auc FROM {_RESULTS} GROUP BY ALL)
FULL JOIN (SELECT experiment, count(*) AS epochs, max({nan_to_null("val_auc")}) AS best_val_auc
           FROM {LATEST_EPOCHS} GROUP BY ALL) USING (experiment)
FULL JOIN (SELECT experiment, {confusion_counts_sql("y_true", "y_pred")} FROM predictions GROUP BY ALL)
    USING (experiment)
"""

RESULT_TABLE = """
SELECT row_index, study_id, experiment, split_column, image_size, batch_size, train_size, val_size,
       test_size, best_epoch, accuracy, auc, precision_macro, recall_macro, f1_macro, tn, fp, fn, tp
FROM experiment_results
"""

GENERALIZATION_GAP = f"""
SELECT study_id, dataset_version, metric,
       first(value ORDER BY row_index) FILTER (split_column = 'split_random') AS random_split,
       avg(value) FILTER (split_column IN ('split_cross_a', 'split_cross_b')) AS cross_dataset_mean,
       first(value ORDER BY row_index) FILTER (split_column = 'split_artist') AS artist_split,
       random_split - cross_dataset_mean AS generalization_gap,
       random_split - artist_split AS artist_gap
FROM (SELECT *, unnest(['accuracy', 'auc', 'f1_macro']) AS metric,
             unnest([accuracy, auc, f1_macro]) AS value FROM {_RESULTS})
GROUP BY study_id, dataset_version, metric
"""

ORIGINAL_VS_STANDARDIZED = f"""
SELECT study_id, split_order, split_label,
       avg(accuracy) FILTER (dataset_version = 'original') AS accuracy_original,
       avg(accuracy) FILTER (dataset_version = 'standardized') AS accuracy_standardized,
       avg(auc) FILTER (dataset_version = 'original') AS auc_original,
       avg(auc) FILTER (dataset_version = 'standardized') AS auc_standardized
FROM (SELECT DISTINCT study_id, unnest([1, 2, 3, 4]) AS split_order,
             unnest(['split_random', 'split_artist', 'split_cross_a', 'split_cross_b'])
                 AS split_column,
             unnest(['Random', 'Artist-disjoint', 'Cross-dataset A', 'Cross-dataset B'])
                 AS split_label
      FROM experiment_results)
LEFT JOIN {_RESULTS} USING (study_id, split_column) GROUP BY ALL
"""

METADATA_VERSION_COMPARE = """
WITH r AS (SELECT DISTINCT study_id, experiment, dataset_version, model, accuracy, auc
           FROM metadata_results)
SELECT f.study_id, f.experiment, f.dataset_version, f.accuracy, f.auc,
       f.accuracy - d.accuracy AS accuracy_over_dummy, f.auc - o.auc AS auc_change
FROM r AS f
LEFT JOIN r AS d ON d.study_id = f.study_id AND d.experiment = f.experiment
                AND d.dataset_version = f.dataset_version AND d.model = 'Dummy Classifier'
LEFT JOIN r AS o ON o.study_id = f.study_id AND o.experiment = f.experiment AND o.model = f.model
                AND o.dataset_version = 'original' AND f.dataset_version = 'standardized'
WHERE f.model = 'Random Forest'
"""

TOP_FEATURES = """
SELECT study_id, dataset_version, experiment, model,
       (row_number() OVER (PARTITION BY study_id, dataset_version, experiment, model
                           ORDER BY importance DESC, feature))::INT AS place,
       feature, importance
FROM (SELECT *, unnest(importances, recursive := true)
      FROM (SELECT DISTINCT * FROM metadata_results))
WHERE feature IS NOT NULL AND NOT isnan(importance) QUALIFY place <= 8
"""
