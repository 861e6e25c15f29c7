"""Decision tree classification for tabular data on Spark."""

from tabclass.operators.encoding import Encoder, UnseenCategoryError
from tabclass.operators.sampling import hold_out
from tabclass.plans.training import (
    Settings,
    fit_on_split,
    train_and_evaluate,
    train_and_score,
)
from tabclass.schema import Field, MissingColumnError, Roles
from tabclass.session import build_session
from tabclass.storage.versions import Versions
from tabclass.trees.classifier import Classifier
from tabclass.trees.growth import Limits
from tabclass.trees.model import Trees

__all__ = [
    "Classifier",
    "Encoder",
    "Field",
    "Limits",
    "MissingColumnError",
    "Roles",
    "Settings",
    "Trees",
    "UnseenCategoryError",
    "Versions",
    "build_session",
    "fit_on_split",
    "hold_out",
    "train_and_evaluate",
    "train_and_score",
]
