"""Criteria on a person's events around an index date, nested in groups.

A criterion counts the events of one concept set in a window. Groups ask for all, any or
at least n of their members, which are criteria or groups again. However deep the tree,
its criteria are counted in one join and one aggregation; the groups are then plain
boolean expressions over the counts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import date_lit

INDEX_COLUMNS = ["person_id", "event_id", "index_date", "op_start", "op_end"]


@dataclass(frozen=True)
class Criterion:
    """How many events of a concept set start in a window around the index date.

    The window runs from ``index + start_offset`` (observation start if None) to
    ``index + end_offset`` (observation end if None), always clipped to the index event's
    observation period, bounds inclusive. ``at_most`` None sets no upper limit.
    """

    domain: str
    codeset_id: int
    start_offset: int | None = None
    end_offset: int | None = None
    at_least: int = 0
    at_most: int | None = None
    min_start: dt.date | None = None

    def counts(self) -> Column:
        """Whether an event (domain, codeset_id, start_date) falls in the window."""
        low, high = F.col("op_start"), F.col("op_end")
        if self.start_offset is not None:
            low = F.greatest(low, F.date_add("index_date", self.start_offset))
        if self.end_offset is not None:
            high = F.least(high, F.date_add("index_date", self.end_offset))
        inside = (F.col("domain") == self.domain) & (F.col("codeset_id") == self.codeset_id)
        inside = inside & F.col("start_date").between(low, high)
        return inside if self.min_start is None else inside & (F.col("start_date") >= date_lit(self.min_start))

    def is_met(self) -> Column:
        """Over the daily counts of one index event's person."""
        found = F.coalesce(F.sum(F.when(self.counts(), F.col("records"))), F.lit(0))
        met = found >= self.at_least
        return met if self.at_most is None else met & (found <= self.at_most)


@dataclass(frozen=True)
class Group:
    """Asks for at least ``needed`` of its members."""

    members: tuple[Criterion | Group, ...]
    needed: int

    def is_met(self) -> Column:
        return reduce(add, (m.is_met().cast("int") for m in self.members), F.lit(0)) >= self.needed


def all_of(*members: Criterion | Group) -> Group:
    return Group(members, len(members))


def any_of(*members: Criterion | Group) -> Group:
    return Group(members, 1)


def at_least(needed: int, *members: Criterion | Group) -> Group:
    return Group(members, needed)


def criteria_in(tree: Criterion | Group) -> Iterator[Criterion]:
    """Every criterion of a tree."""
    if isinstance(tree, Criterion):
        yield tree
    else:
        for member in tree.members:
            yield from criteria_in(member)


def with_daily_events(index: DataFrame, events: dict[str, DataFrame], criteria: Iterable[Criterion]) -> DataFrame:
    """Index events with the events of their person that any of ``criteria`` may count.

    ``index`` has the INDEX_COLUMNS; ``events`` holds, per domain, the concept-set events
    (person_id, codeset_id, start_date). Each current record counts once. Records are first
    counted per person, set and day, so a very long history joins as one row per day.
    """
    criteria, daily = list(criteria), []
    for domain, rows in events.items():
        wanted = sorted({c.codeset_id for c in criteria if c.domain == domain})
        daily.append(
            rows.where(F.col("codeset_id").isin(wanted))
            .groupBy("person_id", "codeset_id", "start_date")
            .agg(F.count("*").alias("records"))
            .withColumn("domain", F.lit(domain))
        )
    return index.select(*INDEX_COLUMNS).join(reduce(DataFrame.unionByName, daily), "person_id", "left")


def satisfying(index: DataFrame, events: dict[str, DataFrame], tree: Criterion | Group) -> DataFrame:
    """The index events that satisfy a tree; equal rows of ``index`` count as one."""
    counted = with_daily_events(index, events, criteria_in(tree)).groupBy(*INDEX_COLUMNS)
    return counted.agg(tree.is_met().alias("_met")).where("_met").drop("_met")
