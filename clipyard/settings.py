"""Thresholds, names and folder conventions shared by all operators.

The defaults are the rules of the single-job preparation tool this library
scales out: where the media lake and run lake live, which output ratios the
generation service accepts, and the limits of the advisory quality checks.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    # Folder that relative job paths are resolved against.
    lake_root: str = "/lake"
    # Folder holding one sub-folder per run.
    runs_root: str = "/lake/runs"
    # Prefix of the links the run viewer serves artifacts under.
    link_prefix: str = "/runs"
    # Model named in every generation request.
    model: str = "perf_model_2"
    # Output ratios accepted by the generation service, in preference order.
    ratios: tuple = ("1280:720", "720:1280", "960:960", "1104:832", "832:1104", "1584:672")
    # Default wait for a remote task, in minutes.
    default_timeout_minutes: float = 15.0
    # Automatic trim: clips longer than this many seconds get a centred window ...
    auto_trim_min_seconds: float = 6.0
    # ... of this length.
    auto_trim_seconds: float = 5.0
    # Portrait crop: width share of the source, target aspect and top bias.
    crop_width_share: float = 0.74
    crop_aspect: float = 0.8
    crop_top_bias: float = 0.18
    # Longer side of an image converted from HEIC.
    converted_side: int = 2400
    # Quality warnings: clip length bounds, smallest portrait, widest portrait.
    min_clip_seconds: float = 3.0
    max_clip_seconds: float = 30.0
    min_image_width: int = 900
    min_image_height: int = 1100
    max_image_aspect: float = 0.9


DEFAULT_SETTINGS = Settings()

# File names of the four JSON records a run folder may hold, with their kind.
RECORD_FILES = (
    ("preflight.json", "preflight"),
    ("generation-task.json", "success"),
    ("request.failed.json", "request_failed"),
    ("task.failed.json", "task_failed"),
)

# File names of the five artifacts a run folder may hold, with their key.
ARTIFACT_FILES = (
    ("prepared-image.jpg", "prepared_image"),
    ("normalized-image.png", "normalized_image"),
    ("prepared-video.mp4", "prepared_video"),
    ("generation-output.mp4", "output_video"),
    ("review.md", "review"),
)

# Quality warning codes in the order they are reported.
WARNING_CODES = ("duration_out_of_range", "video_landscape", "image_small", "image_wide")

# Generation outcomes from best to worst; among attempts that tie on order,
# the earlier outcome in this list counts as the latest attempt.
OUTCOME_PRECEDENCE = (
    "succeeded",
    "task_failed",
    "denied",
    "request_failed",
    "timed_out",
    "no_output_url",
    "download_failed",
)
