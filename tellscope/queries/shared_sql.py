"""Shared DuckDB SQL fragments, written for readability rather than performance."""

from tellscope.study import NUMERIC_FEATURES, SPLIT_COLUMNS


def strip_whitespace(expr: str) -> str:
    """Return SQL that trims Unicode whitespace from `expr` and maps empty strings to null."""
    whitespace = r"[\t-\r\x{85}\pZ]+"
    return f"nullif(regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g'), '')"


def extract_artist(path: str) -> str:
    """Return SQL that extracts the artist from a file name."""
    stem = rf"regexp_replace(lower(string_split({path}, '/')[-1]), '\.[^.]*$', '')"
    prefix = f"split_part({stem}, '_', 1)"
    return f"coalesce({strip_whitespace(prefix)}, {stem})"


def extract_extension(path: str) -> str:
    """Return SQL that extracts the lowercase file extension."""
    return rf"lower(regexp_extract({path}, '\.([^./]*)$', 1))"


def nan_to_null(expr: str) -> str:
    """Return SQL that replaces NaN in `expr` with null."""
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def roc_auc_sql(relation: str, keys: str, is_positive: str, score: str) -> str:
    """Return a subquery that computes `auc` per key from the Mann-Whitney sum of mid-ranks."""
    return f"""(
        SELECT {keys}, (sum(mid_rank) FILTER (hit) - count_if(hit) * (count_if(hit) + 1) / 2)
                       / nullif(count_if(hit) * count_if(NOT hit), 0) AS auc
        FROM (SELECT {keys}, {is_positive} AS hit,
                     rank() OVER (PARTITION BY {keys} ORDER BY {score})
                     + (count(*) OVER (PARTITION BY {keys}, {score}) - 1) / 2 AS mid_rank
              FROM {relation})
        GROUP BY ALL)"""


def macro_metrics_sql(relation: str, keys: str, y_true: str, y_pred: str) -> str:
    """Return a subquery that computes `size`, accuracy and macro-averaged metrics per key."""
    return f"""(
        SELECT {keys}, sum(truths)::BIGINT AS size, sum(hits) / sum(truths) AS accuracy,
               avg(if(guesses = 0, 0, hits / guesses)) AS precision_macro,
               avg(if(truths = 0, 0, hits / truths)) AS recall_macro,
               avg(2 * hits / (truths + guesses)) AS f1_macro
        FROM (SELECT {keys}, class, sum(t) AS truths, sum(g) AS guesses, sum(h) AS hits
              FROM (SELECT {keys}, {y_true} AS class, 1 AS t, 0 AS g, ({y_true} = {y_pred})::INT AS h
                    FROM {relation}
                    UNION ALL SELECT {keys}, {y_pred}, 0, 1, 0 FROM {relation})
              GROUP BY ALL)
        GROUP BY ALL)"""


def confusion_counts_sql(y_true: str, y_pred: str) -> str:
    """Return SQL aggregates for the confusion matrix counts tn, fp, fn and tp."""
    cells = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
    return ", ".join(
        f"count(*) FILTER ({y_true} = {actual} AND {y_pred} = {predicted}) AS {name}"
        for name, (actual, predicted) in cells.items()
    )


LISTED_IMAGES = r"""(
    SELECT file_path AS image_path, modified_at, c.*
    FROM file_listing JOIN source_catalog AS c ON starts_with(file_path, c.folder || '/')
    WHERE regexp_matches(lower(file_path), '\.(jpg|jpeg|png|webp)$'))"""

_LOWER_CASED = ", ".join(
    f"lower({strip_whitespace(name)}) AS {name}"
    for name in ("class_name", "source_dataset", *SPLIT_COLUMNS)
)

CLEAN_MANIFEST = f"""(
    SELECT row_index, {strip_whitespace("image_path")} AS image_path, label, {_LOWER_CASED}
    FROM dataset_manifest)"""

NUMBERED_MANIFEST = f"""(
    SELECT *, regexp_replace(image_path, '^/srv/study/', '') AS file_path,
           row_number() OVER (PARTITION BY image_path ORDER BY row_index) AS occurrence
    FROM {CLEAN_MANIFEST})"""

# A PNG is considered readable if it starts with the PNG signature and ends with the IEND chunk.
FILE_SHAPES = """(
    SELECT file_path, octet_length(file_bytes) AS size_bytes, readable,
           CASE WHEN readable THEN ('0x' || digits[33:40])::INT END AS width,
           CASE WHEN readable THEN ('0x' || digits[41:48])::INT END AS height,
           CASE WHEN readable THEN MAP {'00': 1, '02': 3, '06': 4}[digits[51:52]] END AS channels
    FROM (SELECT *, hex(file_bytes) AS digits,
                 coalesce(digits LIKE '89504E470D0A1A0A%49454E44AE426082', false) AS readable
          FROM image_files))"""


def metadata_features_sql(path: str) -> str:
    """Return SQL expressions that derive metadata features from a `FILE_SHAPES` row."""
    return f"""width, height, width / height AS aspect_ratio, size_bytes / 1024 AS file_size_kb,
        ln(1 + size_bytes / 1024) AS log_file_size_kb, width * height / 1e6 AS megapixels, channels,
        (width > height)::INT AS is_landscape, (width < height)::INT AS is_portrait,
        (width = height)::INT AS is_square, {extract_extension(path)} AS file_extension"""


COMPLETE_FEATURES = f"""(
    SELECT DISTINCT * FROM metadata_features
    WHERE {" AND ".join(f"isfinite({name}::DOUBLE)" for name in NUMERIC_FEATURES)})"""

USABLE_SCORES = """(
    SELECT DISTINCT experiment, split_column, phase, epoch, image_path, label, logit::DOUBLE AS z,
           (z >= 0)::INT AS guess, greatest(z, 0) - z * label + ln(1 + exp(-abs(z))) AS loss
    FROM model_scores WHERE label IN (0, 1) AND isfinite(logit))"""

LATEST_EPOCHS = """(
    SELECT DISTINCT * FROM epoch_history AS h
    WHERE attempt = (SELECT max(attempt) FROM epoch_history WHERE experiment = h.experiment))"""

EARLY_STOPPING_EPOCHS = f"""(
    WITH epochs AS {LATEST_EPOCHS},
    judged AS (
        SELECT *, coalesce(isfinite(val_auc), false) AND NOT EXISTS (
            FROM epochs WHERE experiment = e.experiment AND epoch < e.epoch
                          AND isfinite(val_auc) AND val_auc >= e.val_auc) AS improved
        FROM epochs AS e),
    streaks AS (
        SELECT *, count_if(improved) OVER (PARTITION BY experiment ORDER BY epoch) AS streak
        FROM judged),
    counted AS (
        SELECT *, (count_if(NOT improved) OVER so_far)::INT AS patience
        FROM streaks WINDOW so_far AS (PARTITION BY experiment, streak ORDER BY epoch))
    SELECT *, min(epoch) FILTER (patience = 3) OVER (PARTITION BY experiment) AS stop_epoch
    FROM counted)"""
