"""DuckDB reference SQL for the parts of the image queries that need no pixel data.

For jobs that compute pixel statistics, the SQL reads the intermediate table written by the job.
"""

from tellscope.queries.shared_sql import FILE_SHAPES, roc_auc_sql

IMAGE_SHAPES = f"SELECT * FROM {FILE_SHAPES}"

RESIZE_CROP_GEOMETRY = """
SELECT DISTINCT image_path, width, height,
       greatest(256, round_even(width * (256 / least(width, height)), 0))::BIGINT AS resized_width,
       greatest(256, round_even(height * (256 / least(width, height)), 0))::BIGINT
           AS resized_height,
       (resized_width - 256) // 2 AS crop_left, (resized_height - 256) // 2 AS crop_top
FROM metadata_features WHERE dataset_version = 'original' AND width > 0 AND height > 0
"""

NEAR_DUPLICATES_FROM_HASHES = """
SELECT a.image_path, a.source_dataset, lower(lpad(hex(a.hash), 16, '0')) AS image_hash,
       count(b.hash) AS near_copies,
       count(*) FILTER (a.source_dataset <> b.source_dataset) AS other_source_copies,
       first(b.image_path ORDER BY bit_count(xor(a.hash, b.hash)), b.image_path) AS nearest_path,
       min(bit_count(xor(a.hash, b.hash)))::INTEGER AS nearest_distance,
       [name FOR name IN [
           max('split_artist') FILTER (a.split_artist IN ('val', 'test')
                                       AND b.split_artist = 'train'),
           max('split_cross_a') FILTER (a.split_cross_a IN ('val', 'test')
                                        AND b.split_cross_a = 'train'),
           max('split_cross_b') FILTER (a.split_cross_b IN ('val', 'test')
                                        AND b.split_cross_b = 'train'),
           max('split_random') FILTER (a.split_random IN ('val', 'test')
                                       AND b.split_random = 'train')
       ] IF name IS NOT NULL] AS leaking_splits
FROM image_hashes AS a
LEFT JOIN image_hashes AS b
    ON a.image_path <> b.image_path AND bit_count(xor(a.hash, b.hash)) <= 10
GROUP BY a.image_path, a.source_dataset, a.hash
"""

_TRAIT_GROUP_KEYS = "trait, split_column, split_name"
ARTEFACTS_FROM_TRAITS = f"""
WITH measures AS (
    FROM (
        UNPIVOT (UNPIVOT pixel_traits_original ON brightness, contrast, chroma, sharpness
                 INTO NAME trait VALUE amount)
        ON split_random, split_cross_a, split_cross_b INTO NAME split_column VALUE split_name
    ) WHERE split_name IN ('train', 'test'))
SELECT *, coalesce(max(auc) OVER pair > 0.5 AND min(auc) OVER pair < 0.5, false) AS inverted
FROM (SELECT {_TRAIT_GROUP_KEYS},
             count(*) FILTER (label = 1) AS art_images, count(*) FILTER (label = 0) AS photo_images,
             avg(amount) FILTER (label = 1) AS art_mean,
             avg(amount) FILTER (label = 0) AS photo_mean
      FROM measures GROUP BY ALL)
JOIN {roc_auc_sql("measures", _TRAIT_GROUP_KEYS, "label = 1", "amount")} USING ({_TRAIT_GROUP_KEYS})
WINDOW pair AS (PARTITION BY trait, split_column)
"""
