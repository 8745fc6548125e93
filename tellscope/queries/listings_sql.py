"""DuckDB reference SQL for the file listing queries."""

from tellscope.queries.shared_sql import (
    LISTED_IMAGES,
    extract_artist,
    extract_extension,
)

SOURCE_INVENTORY = f"""
SELECT coalesce(c.source_dataset, 'none') AS source_dataset,
       {extract_extension("file_path")} AS file_extension,
       file_extension IN ('jpg', 'jpeg', 'png', 'webp') AS is_image,
       count(*) AS file_count, sum(coalesce(size_bytes, 0))::BIGINT AS total_bytes
FROM (FROM file_listing QUALIFY row_number() OVER (
          PARTITION BY file_path ORDER BY listed_at DESC, size_bytes DESC NULLS LAST) = 1)
LEFT JOIN source_catalog AS c ON starts_with(file_path, c.folder || '/')
GROUP BY 1, 2
"""

MANIFEST_RECORDS = f"""
SELECT image_path, label, class_name, source_dataset,
       CASE WHEN NOT has_style_folders THEN NULL
            WHEN list_contains(parts, 'train') THEN 'train'
            WHEN list_contains(parts, 'test') THEN 'test' END AS original_split,
       parts[list_position(parts, original_split) + 1] AS original_style,
       CASE WHEN class_name = 'art' THEN {extract_artist("image_path")} END AS artist
FROM (SELECT DISTINCT * EXCLUDE (modified_at), string_split(lower(image_path), '/') AS parts
      FROM {LISTED_IMAGES})
"""
