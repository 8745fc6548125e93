"""DuckDB reference SQL for the manifest queries."""

from tellscope.queries.shared_sql import (
    CLEAN_MANIFEST,
    FILE_SHAPES,
    NUMBERED_MANIFEST,
    extract_artist,
)
from tellscope.study import METADATA_SPLITS, SPLIT_COLUMNS, SPLIT_NAMES

_UNPIVOTED_SPLITS = f"""(
    UNPIVOT {CLEAN_MANIFEST} ON {", ".join(SPLIT_COLUMNS)}
    INTO NAME split_column VALUE split_name)"""

_SPLIT_COMBINATIONS = f"""(
    VALUES {", ".join(str((column, name)) for column in SPLIT_COLUMNS for name in SPLIT_NAMES)}
) AS cells (split_column, split_name)"""

_ROW_VIOLATION_CONDITIONS = {
    "missing_path": "image_path IS NULL",
    "duplicate_path": "image_path IS NOT NULL AND occurrence > 1",
    "bad_label": "(label IN (0, 1)) IS NOT TRUE",
    "unknown_source": "(source_dataset IN (SELECT source_dataset FROM source_catalog)) IS NOT TRUE",
    **{
        f"bad_{column}": f"({column} IN {SPLIT_NAMES}) IS NOT TRUE"
        for column in SPLIT_COLUMNS
    },
}

MANIFEST_CSV_ROUNDTRIP = f"""
SELECT row_index, nullif(image_path, '') AS image_path, label,
       nullif(class_name, '') AS class_name, nullif(source_dataset, '') AS source_dataset,
       {", ".join(f"nullif({column}, '') AS {column}" for column in SPLIT_COLUMNS)}
FROM dataset_manifest
"""

MANIFEST_NORMALIZE = f"SELECT * FROM {CLEAN_MANIFEST}"

_SPLIT_SUMMARIES = " UNION ALL ".join(
    f"""SELECT '{column}_by_source', {column}, source_dataset, count(*) FROM m
        WHERE {column} IS NOT NULL AND source_dataset IS NOT NULL GROUP BY ALL"""
    for column in METADATA_SPLITS
)

MANIFEST_SUMMARY = f"""
WITH m AS {CLEAN_MANIFEST}
SELECT 'source_dataset' AS summary_type, m.source_dataset AS group_name,
       NULL::VARCHAR AS source_dataset, count(*) AS row_count
FROM m WHERE m.source_dataset IS NOT NULL GROUP BY m.source_dataset
UNION ALL
SELECT 'class_name', class_name, NULL, count(*) FROM m WHERE class_name IS NOT NULL GROUP BY ALL
UNION ALL {_SPLIT_SUMMARIES}
"""

_ROW_CHECKS = " UNION ALL ".join(
    f"SELECT '{name}', count(*), list(row_index ORDER BY row_index)[:10] FROM m WHERE {condition}"
    for name, condition in _ROW_VIOLATION_CONDITIONS.items()
)

VALIDATE_MANIFEST = f"""
WITH m AS {NUMBERED_MANIFEST},
sources AS (SELECT count(row_index) AS n FROM source_catalog LEFT JOIN m USING (source_dataset)
            GROUP BY source_dataset),
checks (check_name, violations, examples) AS (
    {_ROW_CHECKS}
    UNION ALL SELECT 'absent_source', count(*), NULL FROM sources WHERE n = 0
    UNION ALL SELECT 'source_size', count(*), NULL FROM sources WHERE n != 10000
    UNION ALL SELECT 'class_size', (count(*) FILTER (class_name = 'art') != 20000)::INT
                     + (count(*) FILTER (class_name = 'photo') != 20000)::INT, NULL FROM m
    UNION ALL SELECT 'absent_label', 2 - count(DISTINCT label), NULL FROM m WHERE label IN (0, 1)
    UNION ALL SELECT 'absent_split_value', count(*), NULL
              FROM {_SPLIT_COMBINATIONS} ANTI JOIN {_UNPIVOTED_SPLITS} USING (split_column, split_name)
    UNION ALL SELECT 'empty_manifest', (count(*) = 0)::INT, NULL FROM m)
SELECT check_name, violations, violations = 0 AS passed, coalesce(examples, []) AS examples
FROM checks
"""

DUPLICATE_PATHS = f"""
WITH m AS (
    SELECT *, [label::VARCHAR, class_name, source_dataset, {", ".join(SPLIT_COLUMNS)}] AS says
    FROM {NUMBERED_MANIFEST})
SELECT later.row_index, image_path, earliest.row_index AS first_row_index, later.occurrence,
       later.says IS DISTINCT FROM earliest.says AS conflicts
FROM m AS later JOIN m AS earliest USING (image_path)
WHERE later.occurrence > 1 AND earliest.occurrence = 1
"""

_FIRST_VIOLATION_CASES = " ".join(
    f"WHEN {condition} THEN '{'bad_split' if name.startswith('bad_split') else name}'"
    for name, condition in _ROW_VIOLATION_CONDITIONS.items()
)

MANIFEST_QUARANTINE = f"""
SELECT row_index, image_path,
       CASE {_FIRST_VIOLATION_CASES}
            WHEN readable IS NULL THEN 'missing_file'
            WHEN NOT readable THEN 'unreadable_file' ELSE 'ok' END AS status
FROM {NUMBERED_MANIFEST} LEFT JOIN {FILE_SHAPES} USING (file_path)
"""

MISSING_IMAGE_PATHS = f"""
SELECT row_index, if(image_path LIKE '/%', '', '/srv/study/') || image_path AS resolved_path
FROM {CLEAN_MANIFEST}
WHERE image_path IS NOT NULL AND resolved_path NOT IN (
    SELECT if(file_path LIKE '/%', '', '/srv/study/') || file_path FROM file_listing)
"""

PENDING_STANDARDIZATION = f"""
SELECT row_index, image_path,
       printf('data/standardized/%s/%05d.jpg', source_dataset, row_index) AS standardized_path
FROM {CLEAN_MANIFEST}
WHERE image_path IS NOT NULL AND source_dataset IS NOT NULL
  AND standardized_path NOT IN (SELECT file_path FROM file_listing)
"""

SPLIT_LABEL_COVERAGE = f"""
SELECT split_column, split_name, count(row_index) AS row_count,
       count(*) FILTER (label = 0) AS photo_rows, count(*) FILTER (label = 1) AS art_rows,
       count(row_index) FILTER ((label IN (0, 1)) IS NOT TRUE) AS other_rows,
       photo_rows > 0 AND art_rows > 0 AND other_rows = 0 AS passed
FROM {_SPLIT_COMBINATIONS} LEFT JOIN {_UNPIVOTED_SPLITS} USING (split_column, split_name)
GROUP BY split_column, split_name
"""

ARTIST_LEAKAGE = f"""
SELECT split_column, {extract_artist("image_path")} AS artist,
       count(DISTINCT split_name)::INT AS split_count,
       count(*) FILTER (split_name = 'train') AS train_rows,
       count(*) FILTER (split_name = 'val') AS val_rows,
       count(*) FILTER (split_name = 'test') AS test_rows
FROM {_UNPIVOTED_SPLITS}
WHERE class_name = 'art' AND image_path IS NOT NULL AND split_name IN {SPLIT_NAMES}
GROUP BY ALL HAVING split_count > 1
"""
