"""Dashboards and the question suite: many reports from one pass over the fact.

Every report groups the fact by a key of its own. Grouping sets aggregate the
lines by all these keys at once. The totals, a row per group, are stored, and
each report is read from them. Only a report over a dimension also joins that
dimension, to the totals of its key.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.cleaning import month_label
from starloom.operators.ordering import top_k
from starloom.plans.questions import QUESTIONS, canonical_fact, chart_rows
from starloom.sources.files import write_once

#: Totals kept of each group, and the fact column they come from.
TOTALS = {
    "revenue": "payment_value", "paid_lines": "payment_value", "freight": "freight_value",
    "freight_lines": "freight_value", "score": "review_score", "scored_lines": "review_score", "lines": None,
}


class QuestionFailed(RuntimeError):
    """A question of the suite could not be answered."""


@dataclass(frozen=True)
class Report:
    """How a report follows from totals.

    ``value`` is an SQL expression over the totals of a group, and over
    ``found``, the number of different ids in the column that ``counted``
    names. ``through`` names the dimension, and its column, that stands for
    the key.
    """

    value: str
    key: str | None = None
    counted: str | None = None
    through: tuple[str, str] | None = None
    top: int | None = None
    label: str | None = None

    def totals(self) -> list[str]:
        return [t for t in TOTALS if re.search(rf"\b{t}\b", self.value)]

    def fact_columns(self) -> set[str]:
        return {c for c in (self.key, self.counted, *(TOTALS[t] for t in self.totals())) if c}


_CATEGORY = ("dim_products", "product_category_name")
_ORDER_VALUE = "try_divide(CAST(revenue AS DOUBLE), paid_lines)"
REPORTS = {
    "total_revenue": Report("revenue", label="total_revenue"),
    "total_orders": Report("found", counted="order_id", label="total_orders"),
    "total_customers": Report("found", counted="customer_id", label="total_customers"),
    "average_review_score": Report("try_divide(CAST(score AS DOUBLE), scored_lines)", label="average_review_score"),
    "monthly_revenue": Report("revenue", "shipping_limit_date"),
    "orders_by_month": Report("found", "shipping_limit_date", counted="order_id"),
    "top_categories": Report("revenue", "product_id", through=_CATEGORY, top=10),
    "revenue_by_category": Report("revenue", "product_id", through=_CATEGORY),
    "top_sellers": Report("revenue", "seller_id", top=10),
    "revenue_by_seller": Report("revenue", "seller_id"),
    "orders_by_payment_type": Report("lines", "payment_type"),
    "revenue_by_payment_type": Report("revenue", "payment_type"),
    "order_value_by_review_score": Report(_ORDER_VALUE, "review_score"),
    "orders_by_review_score": Report("found", "review_score", counted="order_id"),
    "freight_by_installments": Report("try_divide(CAST(freight AS DOUBLE), freight_lines)", "payment_installments"),
    "revenue_by_state": Report("revenue", "customer_id", through=("dim_customers", "customer_state")),
}


def fact_columns(names: Iterable[str]) -> set[str]:
    """Columns of the fact that some reports need."""
    return set().union(*(REPORTS[name].fact_columns() for name in names))


def _summed(totals: Iterable[str]) -> list[Column]:
    return [F.sum(t).alias(t) for t in totals]


@dataclass(frozen=True)
class GroupTotals:
    """Totals of the fact's lines for the keys of some reports.

    ``frame`` has the columns grouping (key and counted column), key (as
    text), the totals and found.
    """

    frame: DataFrame
    groupings: tuple[tuple[str | None, str | None], ...]
    kept: tuple[str, ...]

    @classmethod
    def of(cls, fact: DataFrame, names: Iterable[str]) -> GroupTotals:
        """Aggregate the fact once for all the named reports and store the totals."""
        reports = [REPORTS[name] for name in names]
        counting = {(r.key, r.counted) for r in reports if r.counted}
        # Where ids are counted within a key, the key's other totals come from the same groups.
        plain = {(r.key, None) for r in reports} - {(key, None) for key, _ in counting}
        groupings = sorted(counting | plain, key=str)
        kept = tuple(t for t in TOTALS if any(t in r.totals() for r in reports))

        columns = sorted({c for grouping in groupings for c in grouping if c})
        sets = sorted({tuple(c for c in columns if c in grouping) for grouping in groupings})
        text = {c: month_label(c) if c == "shipping_limit_date" else F.col(c).cast("string") for c in columns}
        lines = canonical_fact(fact).select(
            *(text[c].alias(f"by_{c}") for c in columns), *sorted({TOTALS[t] for t in kept} - {None}))
        first = {t: (F.count if t.endswith("lines") else F.sum)(TOTALS[t] or F.lit(1)) for t in kept}
        by = [F.col(f"by_{c}") for c in columns]
        grouped = lines.groupingSets([[F.col(f"by_{c}") for c in s] for s in sets], *by).agg(
            F.grouping_id().alias("left_out"), *(a.alias(t) for t, a in first.items()))

        def column(name: str | None) -> Column:
            return F.col(f"by_{name}") if name else F.lit(None).cast("string")

        uses = F.lit(None)
        for s in sets:
            left_out = sum(1 << i for i, c in enumerate(reversed(columns)) if c not in s)
            rows = F.array(*(F.struct(F.lit(str(g)).alias("grouping"), column(g[0]).alias("key"), column(g[1]).alias("id"))
                             for g in groupings if {c for c in g if c} == set(s)))
            uses = F.when(F.col("left_out") == left_out, rows).otherwise(uses)
        totals = (grouped.select(F.explode(uses).alias("use"), *kept).groupBy("use.grouping", "use.key")
                  .agg(*_summed(kept), F.count("use.id").alias("found")))
        return cls(write_once(totals, "fact-totals"), tuple(groupings), kept)

    def chart(self, name: str, dims: Mapping[str, DataFrame]) -> DataFrame:
        """One report as ``label`` (text) and ``value`` (double)."""
        report = REPORTS[name]
        grouping = next(g for g in self.groupings if g[0] == report.key and report.counted in (None, g[1]))
        rows = self.frame.filter(F.col("grouping") == str(grouping))
        sums = [*_summed(self.kept), F.coalesce(F.sum("found"), F.lit(0)).alias("found")]
        if report.key is None:  # one row, even without any line
            rows = rows.agg(*sums).withColumn("key", F.lit(report.label))
        elif report.through:
            table, column = report.through
            named = dims[table].select(F.col(report.key).alias("key"), F.col(column).alias("name"))
            rows = rows.join(named, "key").groupBy(F.col("name").alias("key")).agg(*sums)
        out = rows.select(F.col("key").alias("label"), F.expr(report.value).alias("value"))
        if report.top:
            out = top_k(out, "value", "label", report.top)
        return out.withColumn("value", F.col("value").cast("double"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def dashboard(charts: tuple[str, ...], fact: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """The charts of one dashboard as one long table (chart, label, value).

    Top-k charts are cut before the union; the bundle is unordered.
    """
    totals = GroupTotals.of(fact, charts)
    return _union([totals.chart(name, dims).select(F.lit(name).alias("chart"), "label", "value") for name in charts])


def question_suite(fact: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Answer the eleven questions, all answers in one stored table.

    If that fails, the questions are asked one by one, in order, and the first
    failing one stops the suite with an error naming it.
    """
    try:
        totals = GroupTotals.of(fact, [name for name, _ in QUESTIONS])
        return write_once(_union([
            totals.chart(name, dims).select(F.lit(no).cast("bigint").alias("question_no"), F.lit(text).alias("question"),
                                            "label", "value")
            for no, (name, text) in enumerate(QUESTIONS, start=1)]), "answers")
    except Exception as suite_error:
        for no, (name, _) in enumerate(QUESTIONS, start=1):
            try:
                chart_rows(name, fact, dims).collect()  # a report, or one number
            except Exception as exc:
                raise QuestionFailed(f"question {no} ({name}) failed: {exc}") from exc
        raise QuestionFailed(f"the question suite failed: {suite_error}") from suite_error
