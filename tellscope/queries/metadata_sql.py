"""DuckDB reference SQL for the metadata queries that do not fit a random forest."""

from tellscope.queries.shared_sql import (
    COMPLETE_FEATURES,
    FILE_SHAPES,
    NUMBERED_MANIFEST,
    metadata_features_sql,
    macro_metrics_sql,
)
from tellscope.study import CANDIDATE_TASKS, METADATA_TASKS, NUMERIC_FEATURES

_TASK_KEYS = "dataset_version, target_name, split_column"


def _expand_by_task(relation: str, tasks) -> str:
    union_sql = " UNION ALL ".join(
        f"""SELECT dataset_version, '{task.target_name}' AS target_name,
                   '{task.split_column}' AS split_column, {task.split_column} AS split_name,
                   {task.target}::VARCHAR AS class_value FROM {relation}"""
        for task in tasks
    )
    return f"({union_sql})"


def _unpivot_features(relation: str) -> str:
    union_sql = " UNION ALL ".join(
        f"SELECT dataset_version, '{name}' AS feature, {name}::DOUBLE AS value FROM {relation}"
        for name in NUMERIC_FEATURES
    )
    return f"({union_sql})"


EXTRACT_METADATA_FEATURES = f"""
SELECT image_path, label, class_name, source_dataset, split_random, split_cross_a, split_cross_b,
       {metadata_features_sql("image_path")}
FROM {NUMBERED_MANIFEST} JOIN {FILE_SHAPES} USING (file_path)
WHERE occurrence = 1 AND readable
"""

VALIDATE_FEATURES = f"""
WITH v AS {_unpivot_features("metadata_features")}
SELECT *, violations = 0 AS passed FROM (
    SELECT dataset_version, 'missing' AS check_name, feature AS column_name,
           count(*) FILTER (value IS NULL OR isnan(value)) AS violations FROM v GROUP BY ALL
    UNION ALL
    SELECT dataset_version, 'infinite', feature, count(*) FILTER (isinf(value)) FROM v GROUP BY ALL
    UNION ALL
    SELECT dataset_version, 'duplicate', 'image_path', count(*) - count(DISTINCT image_path)
    FROM metadata_features GROUP BY ALL)
"""

METADATA_FEATURE_MATRIX = f"""
WITH f AS {COMPLETE_FEATURES}
SELECT image_path, dataset_version, label,
       list_concat([{", ".join(NUMERIC_FEATURES)}]::DOUBLE[],
                   [(e IS NOT DISTINCT FROM file_extension)::DOUBLE FOR e IN known]) AS features
FROM f JOIN (SELECT dataset_version, list_sort(list_distinct(list(file_extension))) AS known
             FROM f GROUP BY ALL) USING (dataset_version)
"""

METADATA_FEATURE_NAMES = f"""
SELECT dataset_version, unnest(range(len(names)))::INT AS position, unnest(names) AS feature
FROM (SELECT dataset_version, {list(NUMERIC_FEATURES)}
             || list_sort(list_distinct(list('file_extension_' || file_extension))) AS names
      FROM {COMPLETE_FEATURES} GROUP BY ALL)
"""

_MEDIANS = ", ".join(
    f"median({name}::DOUBLE) FILTER (isfinite({name}::DOUBLE)) AS median_{name}"
    for name in ("width", "height", "aspect_ratio", "file_size_kb", "megapixels")
)

SOURCE_METADATA_PROFILE = f"""
SELECT dataset_version, source_dataset, class_name, count(*) AS image_count, {_MEDIANS}
FROM (SELECT DISTINCT * FROM metadata_features)
WHERE source_dataset IS NOT NULL AND class_name IS NOT NULL GROUP BY ALL
"""

STANDARDIZATION_EFFECT = f"""
SELECT feature, min(raw) AS original_min, max(raw) AS original_max,
       count(DISTINCT raw) AS original_values, min(done) AS standardized_min,
       max(done) AS standardized_max, count(DISTINCT done) AS standardized_values,
       original_values > 1 AND standardized_values = 1 AS made_constant
FROM (SELECT unnest({list(NUMERIC_FEATURES)}) AS feature)
LEFT JOIN (SELECT feature, if(dataset_version = 'original', value, NULL) AS raw,
                  if(dataset_version = 'standardized', value, NULL) AS done
           FROM {_unpivot_features(COMPLETE_FEATURES)}) USING (feature)
GROUP BY feature
"""

EXPERIMENT_PRECONDITIONS = f"""
SELECT {_TASK_KEYS}, train_size, test_size,
       list_sort([c FOR c IN list_distinct(tested) IF NOT list_contains(trained, c)])
           AS unseen_classes,
       train_size > 0 AND test_size > 0 AND len(unseen_classes) = 0 AS can_run
FROM (SELECT {_TASK_KEYS}, count(class_value) FILTER (split_name = 'train') AS train_size,
             count(class_value) FILTER (split_name = 'test') AS test_size,
             list(if(split_name = 'train', class_value, NULL)) AS trained,
             list(if(split_name = 'test', class_value, NULL)) AS tested
      FROM {_expand_by_task("(SELECT DISTINCT * FROM metadata_features)", CANDIDATE_TASKS)} GROUP BY ALL)
"""

CLASS_WEIGHTS = f"""
SELECT {_TASK_KEYS}, class_value, count(*) AS train_rows, count(*) / sum(count(*)) OVER task AS prior,
       sum(count(*)) OVER task / (count(*) OVER task * count(*)) AS weight
FROM {_expand_by_task(COMPLETE_FEATURES, METADATA_TASKS)}
WHERE split_name = 'train' AND class_value IS NOT NULL
GROUP BY {_TASK_KEYS}, class_value WINDOW task AS (PARTITION BY {_TASK_KEYS})
"""

PRIOR_BASELINE = f"""
WITH commonest AS (
    SELECT {_TASK_KEYS}, sum(train_rows)::BIGINT AS train_size,
           first(class_value ORDER BY train_rows DESC, try_cast(class_value AS INT), class_value)
               AS predicted_class
    FROM ({CLASS_WEIGHTS}) GROUP BY ALL),
tested AS (
    FROM {_expand_by_task(COMPLETE_FEATURES, METADATA_TASKS)} JOIN commonest USING ({_TASK_KEYS})
    WHERE split_name = 'test' AND class_value IS NOT NULL)
SELECT {_TASK_KEYS}, predicted_class, train_size, size AS test_size, accuracy,
       if(classes > 1, 0.5::DOUBLE, NULL) AS auc, precision_macro, recall_macro, f1_macro
FROM commonest
JOIN {macro_metrics_sql("tested", _TASK_KEYS, "class_value", "predicted_class")} USING ({_TASK_KEYS})
JOIN (SELECT {_TASK_KEYS}, count(DISTINCT class_value) AS classes FROM tested GROUP BY ALL)
    USING ({_TASK_KEYS})
"""
