"""Calendar months as job parameters. A period is a month encoded as the integer ``YYYYMM``."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime


def now() -> datetime:
    """Return the current UTC time as a naive datetime truncated to seconds, for model and run timestamps."""
    return datetime.now(UTC).replace(microsecond=0, tzinfo=None)


def first_day(period: int) -> date:
    """Return the first day of a period, or raise ``ValueError`` if it is not a valid month."""
    return date(period // 100, period % 100, 1)


def shift_period(period: int, months: int) -> int:
    """Shift a period forward by ``months``, or backward if negative."""
    start = first_day(period)
    year_offset, month_index = divmod(start.month - 1 + months, 12)
    return (start.year + year_offset) * 100 + month_index + 1


@dataclass(frozen=True)
class Months:
    """An inclusive range of consecutive periods."""

    first: int
    last: int

    def __post_init__(self) -> None:
        if first_day(self.first) > first_day(self.last):
            raise ValueError(
                f"A range of months cannot run from {self.first} back to {self.last}"
            )

    @classmethod
    def starting(cls, first: int, length: int) -> Months:
        return cls(first, shift_period(first, length - 1))

    @classmethod
    def ending(cls, last: int, length: int) -> Months:
        return cls(shift_period(last, 1 - length), last)

    def __iter__(self) -> Iterator[int]:
        period = self.first
        while period <= self.last:
            yield period
            period = shift_period(period, 1)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def __str__(self) -> str:
        return f"{first_day(self.first):%Y-%m} to {first_day(self.last):%Y-%m}"


@dataclass(frozen=True)
class Fold:
    """An out-of-time split: train on ``training_months`` from ``start``, validate ``gap`` months after training ends."""

    start: int
    training_months: int = 7
    gap: int = 1

    def __post_init__(self) -> None:
        if self.training_months < 1 or self.gap < 1:
            raise ValueError(
                "A fold needs at least one training month and a later validation month"
            )

    @property
    def name(self) -> date:
        """The fold's identifier in tables: the first day of its first training month."""
        return first_day(self.start)

    @property
    def train(self) -> Months:
        return Months.starting(self.start, self.training_months)

    @property
    def val(self) -> Months:
        return Months.starting(shift_period(self.train.last, self.gap), 1)


def sliding_folds(
    months: Months, training_months: int = Fold.training_months
) -> tuple[Fold, ...]:
    """Return all sliding-window folds that fit within ``months``, using a one-month step."""
    folds = (Fold(start, training_months) for start in months)
    return tuple(fold for fold in folds if fold.val.last <= months.last)
