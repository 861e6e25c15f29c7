"""Schema definitions and validation for column names, types and roles."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

FIELD_TYPES = ("bigint", "double", "string")


class MissingColumnError(ValueError):
    """Raised when a table is missing a required column."""


def require_columns(available: Iterable[str], required: Iterable[str]) -> None:
    """Raise ``MissingColumnError`` listing any required columns that are not available."""
    available_names = set(available)
    missing = [name for name in required if name not in available_names]
    if missing:
        raise MissingColumnError(f"missing column(s): {', '.join(missing)}")


def check_column_conflicts(existing: Iterable[str], added: Iterable[str]) -> None:
    """Raise ``ValueError`` if a column added by a step conflicts with an existing column name."""
    conflicts = sorted({name.lower() for name in existing} & set(added))
    if conflicts:
        raise ValueError(
            f"rename the column(s) {', '.join(conflicts)}: this step adds its own"
        )


@dataclass(frozen=True)
class Field:
    """A column in a text input schema. ``raw_name`` is its source column name and defaults to ``name``."""

    name: str
    data_type: str
    raw_name: str = ""

    def __post_init__(self) -> None:
        if self.data_type not in FIELD_TYPES:
            raise ValueError(
                f"{self.name}: type {self.data_type} is not one of {FIELD_TYPES}"
            )
        if not self.raw_name:
            object.__setattr__(self, "raw_name", self.name)

    @property
    def is_number(self) -> bool:
        return self.data_type != "string"


@dataclass(frozen=True)
class Roles:
    """The label, feature and key columns of a classification job.

    ``key`` identifies a row and determines its train/holdout assignment. ``positive`` is the positive
    class, whose proportion is stored at every tree node as ``yes_share``.
    """

    label: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    key: str = "row_id"
    positive: str = "yes"

    def __post_init__(self) -> None:
        object.__setattr__(self, "numeric", tuple(self.numeric))
        object.__setattr__(self, "categorical", tuple(self.categorical))
        if not self.features:
            raise ValueError("at least one feature is needed")
        names = [self.key, *self.labelled]
        duplicates = sorted({name for name in names if names.count(name) > 1})
        if duplicates:
            raise ValueError(
                f"column(s) with more than one role: {', '.join(duplicates)}"
            )

    @classmethod
    def assign(
        cls,
        columns: Sequence[str],
        label: str,
        categorical: Sequence[str],
        key: str = "row_id",
        ignore: Sequence[str] = (),
        positive: str = "yes",
    ) -> Roles:
        """Assign column roles, treating every feature not listed in ``categorical`` as numeric."""
        require_columns(columns, [label, *categorical])
        excluded = {key, label, *categorical, *ignore}
        numeric = tuple(name for name in columns if name not in excluded)
        return cls(label, numeric, tuple(categorical), key, positive)

    @property
    def features(self) -> tuple[str, ...]:
        """The feature columns in feature matrix order: numeric, then categorical."""
        return self.numeric + self.categorical

    @property
    def labelled(self) -> tuple[str, ...]:
        """The columns of a training row: the features, then the label."""
        return (*self.features, self.label)
