"""Summarize the answers to the eight business questions as a table and as text."""

from collections import defaultdict
from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.reshape import unpivot_metrics, union_all

# Maps each insight ID to its topic and the template used to format each subject.
_SENTENCE_TEMPLATES = {
    1: (
        "Most valuable segment",
        "{subject}, with {revenue:$} and a mean age of {mean_age:.1f}",
    ),
    2: (
        "Strongest calendar month",
        "month {subject}, with {mean_revenue:$} on average",
    ),
    3: (
        "Best margin after discounts and returns",
        "{subject}, at {effective_margin_pct:.1%}",
    ),
    4: (
        "Link between ratings given and orders placed",
        "{subject}, with r = {pearson_r:.2f}",
    ),
    5: (
        "Highest share of visits made by buyers",
        "{subject}, at {conversion_rate:.1%}",
    ),
    6: (
        "Revenue forecast",
        "{fitted:$} ({band_low:$} to {band_high:$}) at month index {subject}",
    ),
    7: ("Greatest stock-out risks, as product:reorder point", "{detail}"),
    8: (
        "Revenue overstated by ignoring returns",
        "{overstatement:.2%}, {gross:$} against {net:$}",
    ),
}


def headline_findings(insights: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize the insight tables as (insight, subject, metric, value, detail) rows."""

    def build_finding(
        insight_id: int, df: DataFrame, subject: Column, *metrics: str
    ) -> DataFrame:
        labeled_df = df.select(
            F.lit(insight_id).alias("insight"), subject.alias("subject"), *metrics
        )
        return unpivot_metrics(labeled_df, "insight", "subject")

    def build_top_finding(
        insight_id: int, df: DataFrame, subject: Column, rank_by: str, *metrics: str
    ) -> DataFrame:
        top_df = df.dropna(subset=rank_by).orderBy(F.desc(rank_by), subject).limit(1)
        return build_finding(insight_id, top_df, subject, rank_by, *metrics)

    peak_month = insights["seasonality_profile"].filter("is_peak")
    strength = F.coalesce("strength", F.lit("undefined"))
    country_device = F.concat_ws(" / ", "country", "device")
    forecast = insights["revenue_forecast"].filter(F.col("actual").isNull())
    findings = [
        build_top_finding(
            1, insights["segment_summary"], F.col("segment"), "revenue", "mean_age"
        ),
        build_finding(
            2, peak_month, F.col("calendar_month").cast("string"), "mean_revenue"
        ),
        build_top_finding(
            3, insights["category_margin"], F.col("category"), "effective_margin_pct"
        ),
        build_finding(4, insights["rating_repeat_correlation"], strength, "pearson_r"),
        build_top_finding(
            5, insights["session_conversion"], country_device, "conversion_rate"
        ),
        build_finding(
            6,
            forecast,
            F.col("month_index").cast("string"),
            "fitted",
            "band_low",
            "band_high",
        ),
        build_finding(
            8, insights["gross_vs_net"], F.lit("all"), "gross", "net", "overstatement"
        ),
    ]
    risks = _risk_finding(7, insights["top_stockout_risks"])
    return union_all(findings).unionByName(risks, allowMissingColumns=True)


def _risk_finding(insight_id: int, top_risks: DataFrame) -> DataFrame:
    entry = F.concat_ws(":", "product_id", "recommended_reorder_point").alias("entry")
    ranked_entries = F.sort_array(F.collect_list(F.struct("risk_rank", entry)))
    return top_risks.agg(
        F.lit(insight_id).alias("insight"),
        F.lit("all").alias("subject"),
        F.lit("product_count").alias("metric"),
        F.count("*").cast("double").alias("value"),
        F.array_join(ranked_entries["entry"], ",").alias("detail"),
    )


class _MetricFormatter(Formatter):
    """Formatter that adds a `$` format spec for whole dollars and renders None as "n/a"."""

    def format_field(self, value: object, format_spec: str) -> str:
        if value is None:
            return "n/a"
        return f"${value:,.0f}" if format_spec == "$" else format(value, format_spec)


def format_findings(findings: DataFrame) -> list[str]:
    """Return one sentence per insight. `findings` has at most 16 rows, so it is safe to collect."""
    metrics_by_insight = defaultdict(lambda: defaultdict(dict))
    for row in sorted(
        findings.collect(), key=lambda row: (len(row.subject), row.subject)
    ):
        metrics_by_insight[row.insight][row.subject] |= {
            row.metric: row.value,
            "detail": row.detail or None,
        }
    sentences = []
    for insight_id, (topic, template) in _SENTENCE_TEMPLATES.items():
        answers = [
            _MetricFormatter().format(template, subject=subject, **metrics)
            for subject, metrics in metrics_by_insight[insight_id].items()
        ]
        sentences.append(
            f"{insight_id}. {topic}: {' and '.join(answers) or 'not enough data'}."
        )
    return sentences
