"""Shared definitions for an art-versus-photo study: classes, splits, tasks and experiments."""

from collections.abc import Iterable
from dataclasses import dataclass, replace

from tellscope.errors import UsageError

SEED = 42
IMAGES_PER_SOURCE = 10_000
IMAGE_EXTENSIONS = ("jpg", "jpeg", "png", "webp")

# Base directory for relative image paths, unless a job overrides it.
DEFAULT_ROOT = "/srv/study/"

# A class's label is its index in this tuple.
CLASS_NAMES = ("photo", "art")

SPLIT_NAMES = ("train", "val", "test")
SPLIT_COLUMNS = ("split_random", "split_cross_a", "split_cross_b", "split_artist")
CROSS_SPLITS = ("split_cross_a", "split_cross_b")
METADATA_SPLITS = ("split_random", *CROSS_SPLITS)

ORIGINAL = "original"
STANDARDIZED = "standardized"
VERSIONS = (ORIGINAL, STANDARDIZED)

# Side length in pixels of a standardized image and of the classifier's input crop.
STANDARD_SIDE = 256
CROP_SIDE = 224

# Numeric image metadata features, in model input order.
NUMERIC_FEATURES = (
    "width",
    "height",
    "aspect_ratio",
    "file_size_kb",
    "log_file_size_kb",
    "megapixels",
    "channels",
    "is_landscape",
    "is_portrait",
    "is_square",
)

METRICS = ("accuracy", "auc", "precision_macro", "recall_macro", "f1_macro")
CONFUSION_COUNTS = ("tn", "fp", "fn", "tp")
METRIC_DECIMALS = 4
LOSS_DECIMALS = 6

BASELINE_MODEL = "Dummy Classifier"
FOREST_MODEL = "Random Forest"

MAX_EPOCHS = 8
EARLY_STOPPING_PATIENCE = 3


@dataclass(frozen=True)
class Task:
    """A metadata-only classification task that predicts the `target` column for one split."""

    name: str
    target_name: str
    target: str
    split_column: str


LABEL_RANDOM = Task("label_random", "art_photo_label", "label", "split_random")
LABEL_CROSS_A = Task("label_cross_a", "art_photo_label", "label", "split_cross_a")
LABEL_CROSS_B = Task("label_cross_b", "art_photo_label", "label", "split_cross_b")
SOURCE_RANDOM = Task(
    "source_random", "source_dataset", "source_dataset", "split_random"
)
METADATA_TASKS = (LABEL_RANDOM, LABEL_CROSS_A, LABEL_CROSS_B, SOURCE_RANDOM)

# All target/split combinations, including those that test on sources unseen in training.
CANDIDATE_TASKS = (
    *METADATA_TASKS,
    Task("source_cross_a", "source_dataset", "source_dataset", "split_cross_a"),
    Task("source_cross_b", "source_dataset", "source_dataset", "split_cross_b"),
)

# Name prefix of the pixel experiments for each image version.
EXPERIMENT_PREFIXES = {ORIGINAL: "cnn_scratch_", STANDARDIZED: "cnn_std_"}


@dataclass(frozen=True)
class Experiment:
    """A pixel classifier trained and tested on one image version and one split."""

    version: str
    split_column: str
    study_id: int = 0

    @property
    def name(self) -> str:
        """The experiment name, e.g. `cnn_std_artist`, or `cnn_std_artist_s5` in study 5."""
        name = EXPERIMENT_PREFIXES[self.version] + self.split_column.removeprefix(
            "split_"
        )
        return f"{name}_s{self.study_id}" if self.study_id else name


EXPERIMENTS = tuple(
    Experiment(version, split) for version in VERSIONS for split in SPLIT_COLUMNS
)


def select_experiments(
    version: str, names: Iterable[str] | None = None, study_id: int = 0
) -> list[Experiment]:
    """Return a study's experiments for one image version, optionally filtered by `names`.

    Names match with or without the study suffix.
    """
    available = {
        e.name: replace(e, study_id=study_id)
        for e in EXPERIMENTS
        if e.version == version
    }
    requested = set(available if names is None else names)
    selected = [e for name, e in available.items() if requested & {name, e.name}]
    if not selected:
        raise UsageError(
            f"{sorted(requested)} matches no {version} experiment of {list(available)}"
        )
    return selected
