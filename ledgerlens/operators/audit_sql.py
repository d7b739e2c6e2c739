"""Reference SQL for the audit and the reports built on it.

Written for any SQL engine with ``count_if`` and ``stddev_samp`` over a
``ledger`` table; ``tests/`` runs it in DuckDB and compares the results with
the DataFrame operators.  ``AUDIT_SQL`` is the audit itself; the report
queries wrap it in a ``WITH audit AS (...)`` clause.
"""

_LEDGER_PASSTHROUGH = (
    "record_id, month, region, product, channel, units_sold, unit_price, revenue, cost, profit, "
    "anomaly_type, posted_at, loaded_at"
)


def audit_sql_over(source: str, passthrough: str = _LEDGER_PASSTHROUGH) -> str:
    """Reference SQL for the audit of the rows of ``source`` (a table name or a parenthesised query)."""
    return f"""
WITH baseline AS (
  SELECT product, CASE WHEN min(revenue) = max(revenue) THEN min(revenue)::DOUBLE ELSE avg(revenue::DOUBLE) END AS rev_mean,
    CASE WHEN min(revenue) = max(revenue) THEN 0 * stddev_samp(revenue::DOUBLE) ELSE stddev_samp(revenue::DOUBLE) END AS rev_std
  FROM {source} AS src WHERE product IS NOT NULL GROUP BY product
), flagged AS (
  SELECT l.*,
    coalesce(l.revenue < 0, false) AS negative_revenue,
    coalesce(l.revenue::DOUBLE > b.rev_mean + 3 * b.rev_std, false) AS revenue_spike,
    coalesce(l.cost > l.revenue, false) AS cost_exceeds_revenue,
    coalesce(CASE WHEN l.revenue > 0 THEN l.profit * 100 < l.revenue * -20
                  WHEN l.revenue < 0 THEN l.profit * 100 > l.revenue * -20
                  ELSE false END, false) AS severe_loss,
    coalesce(l.units_sold = 0 AND l.revenue > 0, false) AS units_zero_revenue_exists,
    coalesce(l.revenue = 0 AND l.units_sold > 0, false) AS zero_revenue,
    (l.region IS NULL OR l.region = '') AS missing_region
  FROM {source} AS l LEFT JOIN baseline b ON l.product = b.product
), scored AS (
  SELECT *,
    (5 * negative_revenue::INT + 4 * revenue_spike::INT + 3 * cost_exceeds_revenue::INT
     + 3 * severe_loss::INT + 2 * units_zero_revenue_exists::INT + 2 * zero_revenue::INT
     + missing_region::INT)::INT AS anomaly_score,
    (negative_revenue::INT + revenue_spike::INT + cost_exceeds_revenue::INT + severe_loss::INT
     + units_zero_revenue_exists::INT + zero_revenue::INT + missing_region::INT)::INT AS flag_count
  FROM flagged
)
SELECT {passthrough},
  negative_revenue, revenue_spike, cost_exceeds_revenue, severe_loss, units_zero_revenue_exists,
  zero_revenue, missing_region, anomaly_score, anomaly_score > 0 AS is_anomaly,
  CASE WHEN anomaly_score >= 5 THEN 'CRITICAL' WHEN anomaly_score >= 3 THEN 'HIGH'
       WHEN anomaly_score > 0 THEN 'MEDIUM' ELSE 'CLEAN' END AS severity,
  flag_count
FROM scored
"""


AUDIT_SQL = audit_sql_over("ledger")


def _over_audit(select: str, **more: str) -> str:
    extra = "".join(f",\n{name} AS ({sql})" for name, sql in more.items())
    return f"WITH audit AS ({AUDIT_SQL}){extra}\n{select}"


ANOMALY_LOG_SQL = _over_audit(
    """SELECT record_id, month, region, product, channel, units_sold, revenue, cost, profit,
  anomaly_score, severity, negative_revenue, revenue_spike, cost_exceeds_revenue, severe_loss,
  units_zero_revenue_exists, zero_revenue, missing_region
FROM audit WHERE is_anomaly
ORDER BY anomaly_score DESC, record_id NULLS LAST"""
)

CLEAN_RECORDS_SQL = _over_audit(
    """SELECT record_id, month, region, product, channel, units_sold, unit_price, revenue, cost, profit
FROM audit WHERE NOT is_anomaly"""
)

KPI_SUMMARY_SQL = _over_audit(
    """SELECT count(*)::BIGINT AS total_records,
  count_if(NOT is_anomaly)::BIGINT AS clean_records,
  count_if(is_anomaly)::BIGINT AS anomalies,
  count_if(severity = 'CRITICAL')::BIGINT AS critical,
  count_if(severity = 'HIGH')::BIGINT AS high,
  coalesce(sum(revenue) FILTER (WHERE revenue > 0 AND NOT revenue_spike), 0)::DECIMAL(24,2) AS clean_revenue
FROM audit"""
)

REGION_SUMMARY_SQL = _over_audit(
    """SELECT region,
  count(record_id)::BIGINT AS total_records,
  coalesce(sum(revenue) FILTER (WHERE revenue > 0), 0)::DECIMAL(24,2) AS total_revenue,
  coalesce(sum(profit), 0)::DECIMAL(24,2) AS total_profit,
  count_if(is_anomaly)::BIGINT AS anomalies,
  round(sum(profit) * 100 / nullif(sum(revenue), 0), 2)::DOUBLE AS avg_margin
FROM audit WHERE region IS NOT NULL AND region <> ''
GROUP BY region ORDER BY region"""
)

MONTHLY_SUMMARY_SQL = _over_audit(
    """SELECT month,
  coalesce(sum(revenue), 0)::DECIMAL(24,2) AS revenue,
  coalesce(sum(profit), 0)::DECIMAL(24,2) AS profit,
  count_if(is_anomaly)::BIGINT AS anomalies
FROM audit WHERE revenue > 0 AND month IS NOT NULL
GROUP BY month ORDER BY month"""
)

PRODUCT_SUMMARY_SQL = _over_audit(
    """SELECT product,
  coalesce(sum(revenue), 0)::DECIMAL(24,2) AS revenue,
  coalesce(sum(units_sold), 0)::BIGINT AS units,
  count_if(is_anomaly)::BIGINT AS anomalies
FROM audit WHERE revenue > 0 AND product IS NOT NULL
GROUP BY product ORDER BY product"""
)

ISSUE_COUNTS_SQL = _over_audit(
    """SELECT issue_type, count FROM (
  SELECT 'negative_revenue' AS issue_type, count_if(negative_revenue)::BIGINT AS count FROM audit
  UNION ALL SELECT 'revenue_spike', count_if(revenue_spike)::BIGINT FROM audit
  UNION ALL SELECT 'cost_exceeds_revenue', count_if(cost_exceeds_revenue)::BIGINT FROM audit
  UNION ALL SELECT 'severe_loss', count_if(severe_loss)::BIGINT FROM audit
  UNION ALL SELECT 'units_zero_revenue_exists', count_if(units_zero_revenue_exists)::BIGINT FROM audit
  UNION ALL SELECT 'zero_revenue', count_if(zero_revenue)::BIGINT FROM audit
  UNION ALL SELECT 'missing_region', count_if(missing_region)::BIGINT FROM audit
) WHERE count > 0 ORDER BY count DESC, issue_type"""
)

SEVERITY_COUNTS_SQL = _over_audit(
    """SELECT g.severity, count(a.severity)::BIGINT AS rows,
  CASE WHEN (SELECT count(*) FROM audit) = 0 THEN 0.0
       ELSE count(a.severity)::DOUBLE / (SELECT count(*) FROM audit) END AS share
FROM (VALUES ('CRITICAL'), ('HIGH'), ('MEDIUM'), ('CLEAN')) g(severity)
LEFT JOIN audit a ON a.severity = g.severity
GROUP BY g.severity"""
)

REVENUE_TOTAL_VARIANTS_SQL = _over_audit(
    """SELECT
  coalesce(sum(revenue) FILTER (WHERE revenue > 0 AND NOT revenue_spike), 0)::DECIMAL(24,2) AS clean_revenue,
  coalesce(sum(revenue) FILTER (WHERE revenue > 0 AND region IS NOT NULL AND region <> ''), 0)::DECIMAL(24,2)
    AS positive_known_region,
  coalesce(sum(revenue) FILTER (WHERE revenue > 0), 0)::DECIMAL(24,2) AS positive_revenue,
  coalesce(sum(revenue) FILTER (WHERE region IS NOT NULL AND region <> ''), 0)::DECIMAL(24,2) AS signed_known_region,
  coalesce(sum(revenue), 0)::DECIMAL(24,2) AS signed_total
FROM audit"""
)

TOP_FLAGGED_PRODUCTS_SQL = _over_audit(
    """SELECT row_number() OVER (ORDER BY anomalies DESC, product)::INT AS rank, product, records, anomalies,
  anomalies::DOUBLE / records AS anomaly_rate
FROM (SELECT product, count(*)::BIGINT AS records, count_if(is_anomaly)::BIGINT AS anomalies
      FROM audit WHERE product IS NOT NULL GROUP BY product)
ORDER BY anomalies DESC, product LIMIT 20"""
)

INJECTION_DETECTION_MATRIX_SQL = _over_audit(
    """SELECT anomaly_type, issue_type, labelled_rows, hits FROM (
  SELECT anomaly_type, count(*)::BIGINT AS labelled_rows,
    count_if(negative_revenue)::BIGINT AS negative_revenue, count_if(revenue_spike)::BIGINT AS revenue_spike,
    count_if(cost_exceeds_revenue)::BIGINT AS cost_exceeds_revenue, count_if(severe_loss)::BIGINT AS severe_loss,
    count_if(units_zero_revenue_exists)::BIGINT AS units_zero_revenue_exists,
    count_if(zero_revenue)::BIGINT AS zero_revenue, count_if(missing_region)::BIGINT AS missing_region
  FROM audit WHERE anomaly_type IS NOT NULL GROUP BY anomaly_type
) UNPIVOT (hits FOR issue_type IN (negative_revenue, revenue_spike, cost_exceeds_revenue, severe_loss,
                                   units_zero_revenue_exists, zero_revenue, missing_region))"""
)

DETECTION_RECALL_BY_LABEL_SQL = _over_audit(
    """SELECT anomaly_type, labelled_rows, detected, own_rule_hits,
  own_rule_hits::DOUBLE / labelled_rows AS recall
FROM (
  SELECT anomaly_type, count(*)::BIGINT AS labelled_rows, count_if(is_anomaly)::BIGINT AS detected,
    CASE WHEN anomaly_type IN ('Negative Revenue', 'Revenue Spike', 'Zero Revenue', 'Cost Exceeds Revenue',
                               'Units Zero but Revenue Non-Zero', 'Missing Region')
    THEN count_if(CASE anomaly_type
        WHEN 'Negative Revenue' THEN negative_revenue WHEN 'Revenue Spike' THEN revenue_spike
        WHEN 'Zero Revenue' THEN zero_revenue WHEN 'Cost Exceeds Revenue' THEN cost_exceeds_revenue
        WHEN 'Units Zero but Revenue Non-Zero' THEN units_zero_revenue_exists
        WHEN 'Missing Region' THEN missing_region END)::BIGINT END AS own_rule_hits
  FROM audit WHERE anomaly_type IS NOT NULL GROUP BY anomaly_type
)"""
)

ROW_MARGIN_SQL = """
SELECT record_id, revenue, profit,
  CASE WHEN revenue = 0 OR revenue IS NULL OR profit IS NULL THEN 0.0
       ELSE profit::DOUBLE / revenue::DOUBLE END AS row_margin
FROM ledger
"""

PRODUCT_BASELINE_SAMPLE_SQL = """
SELECT product, CASE WHEN min(revenue) = max(revenue) THEN min(revenue)::DOUBLE ELSE avg(revenue::DOUBLE) END AS rev_mean,
    CASE WHEN min(revenue) = max(revenue) THEN 0 * stddev_samp(revenue::DOUBLE) ELSE stddev_samp(revenue::DOUBLE) END AS rev_std
FROM ledger WHERE product IS NOT NULL GROUP BY product
"""

PRODUCT_BASELINE_POPULATION_SQL = """
SELECT product, CASE WHEN min(revenue) = max(revenue) THEN min(revenue)::DOUBLE ELSE avg(revenue::DOUBLE) END AS avg_rev,
    CASE WHEN min(revenue) = max(revenue) THEN 0 * stddev_pop(revenue::DOUBLE) ELSE stddev_pop(revenue::DOUBLE) END AS std_rev
FROM ledger GROUP BY product
"""


def rule_sql(rule_name: str) -> str:
    """Reference SQL for one rule: (record_id, <rule_name>) per ledger row."""
    return _over_audit(f"SELECT record_id, {rule_name} FROM audit")

CHANNEL_SUMMARY_SQL = _over_audit(
    """SELECT channel,
  count(*)::BIGINT AS records,
  coalesce(sum(revenue) FILTER (WHERE revenue > 0), 0)::DECIMAL(24,2) AS positive_revenue,
  coalesce(sum(profit), 0)::DECIMAL(24,2) AS total_profit,
  count_if(is_anomaly)::BIGINT AS anomalies,
  round(sum(profit) * 100 / nullif(sum(revenue), 0), 2)::DOUBLE AS margin_pct
FROM audit WHERE channel IS NOT NULL AND channel <> ''
GROUP BY channel ORDER BY channel"""
)

REGION_PRODUCT_LINE_ANOMALIES_SQL = _over_audit(
    """SELECT a.region, c.product_line, count(*)::BIGINT AS records, count_if(a.is_anomaly)::BIGINT AS anomalies,
  count_if(a.is_anomaly)::DOUBLE / count(*) AS anomaly_rate
FROM audit a LEFT JOIN product_catalog c ON a.product = c.product
WHERE a.region IS NOT NULL AND a.region <> ''
GROUP BY a.region, c.product_line
ORDER BY a.region, c.product_line NULLS LAST"""
)


_KPIS = """SELECT count(*) AS total_records, count_if(NOT is_anomaly) AS clean_records,
  count_if(is_anomaly) AS anomalies, count_if(severity = 'CRITICAL') AS critical,
  coalesce(sum(revenue) FILTER (WHERE revenue > 0 AND NOT revenue_spike), 0)::DECIMAL(24,2) AS clean_revenue
FROM audit"""

KPI_CARDS_SQL = _over_audit(
    """SELECT position::INT AS position, label, value::DECIMAL(24,2) AS value, value_text FROM (
  SELECT 1 AS position, 'Total Records' AS label, total_records AS value, format('{:,}', total_records) AS value_text FROM k
  UNION ALL SELECT 2, '✅ Clean Records', clean_records, format('{:,}', clean_records) FROM k
  UNION ALL SELECT 3, '🚨 Anomalies', anomalies, format('{:,}', anomalies) FROM k
  UNION ALL SELECT 4, '🔴 Critical', critical, format('{:,}', critical) FROM k
  UNION ALL SELECT 5, '💰 Clean Revenue', clean_revenue, '₹' || format('{:,.0f}', clean_revenue::DOUBLE) FROM k
)""",
    k=_KPIS,
)

ISSUE_BREAKDOWN_SQL = _over_audit(
    """SELECT row_number() OVER (ORDER BY count DESC, issue_type)::INT AS position,
  array_to_string(list_transform(string_split(issue_type, '_'), lambda w: upper(w[1]) || w[2:]), ' ') AS label,
  count, count * 100.0 / total AS pct_of_total,
  format('{:.1f}', count * 100.0 / total) || '%' AS pct_text
FROM (SELECT i.issue_type, i.count, (SELECT count(*) FROM audit) AS total FROM i)""",
    i=ISSUE_COUNTS_SQL[ISSUE_COUNTS_SQL.index("SELECT issue_type, count FROM (") :],
)

REGION_PERFORMANCE_SQL = _over_audit(
    """SELECT *, '₹' || format('{:,.0f}', total_revenue::DOUBLE) AS revenue_text,
  '₹' || format('{:,.0f}', total_profit::DOUBLE) AS profit_text,
  CASE WHEN avg_margin IS NOT NULL THEN format('{:.1f}', avg_margin) || '%' END AS margin_text
FROM r ORDER BY region""",
    r=REGION_SUMMARY_SQL[REGION_SUMMARY_SQL.index("SELECT region,") :],
)

MONTHLY_TREND_SQL = _over_audit(
    """SELECT *, '₹' || format('{:,.0f}', revenue::DOUBLE) AS revenue_text,
  '₹' || format('{:,.0f}', profit::DOUBLE) AS profit_text,
  CASE WHEN margin_pct IS NULL THEN 'N/A' ELSE format('{:.1f}', margin_pct) || '%' END AS margin_text
FROM (SELECT *, CASE WHEN revenue > 0 THEN profit::DOUBLE * 100 / revenue::DOUBLE END AS margin_pct FROM m)
ORDER BY month""",
    m=MONTHLY_SUMMARY_SQL[MONTHLY_SUMMARY_SQL.index("SELECT month,") :],
)

ANOMALY_LOG_VIEW_SQL = _over_audit(
    """SELECT record_id, month, region, product, channel, units_sold, revenue, cost, profit, anomaly_score, severity,
  """
    + ",\n  ".join(
        f"CASE WHEN {flag} THEN '⚠ FLAG' ELSE '✓' END AS {flag}"
        for flag in [
            "negative_revenue",
            "revenue_spike",
            "cost_exceeds_revenue",
            "severe_loss",
            "units_zero_revenue_exists",
            "zero_revenue",
            "missing_region",
        ]
    )
    + """
FROM audit WHERE is_anomaly
ORDER BY anomaly_score DESC, record_id NULLS LAST"""
)


def current_ledger_audit_sql(latest_version_sql: str) -> str:
    """Reference SQL for the audit of the latest version of every record."""
    return audit_sql_over(f"({latest_version_sql})")

MONTHLY_RULE_HITS_SQL = _over_audit(
    """SELECT month, count(*)::BIGINT AS records, count_if(is_anomaly)::BIGINT AS anomalies,
  count_if(negative_revenue)::BIGINT AS negative_revenue, count_if(revenue_spike)::BIGINT AS revenue_spike,
  count_if(cost_exceeds_revenue)::BIGINT AS cost_exceeds_revenue, count_if(severe_loss)::BIGINT AS severe_loss,
  count_if(units_zero_revenue_exists)::BIGINT AS units_zero_revenue_exists,
  count_if(zero_revenue)::BIGINT AS zero_revenue, count_if(missing_region)::BIGINT AS missing_region
FROM audit GROUP BY month ORDER BY month NULLS FIRST"""
)
