"""The same tables written as plain SQL for DuckDB, to cross-check the jobs.

Each constant is one query over views named like the extracts
(``channels``, ``leads_funnel``, ``web_orders``, ``leads_funnel_refresh``,
``web_orders_refresh``) and returns what the job of the same name returns.
The SQL states the rules directly, row by row, without any of the
distribution choices of the Spark jobs, so agreement between the two is a
check of both. The text readers are spelled out below as SQL expression
templates.
"""

from __future__ import annotations

_NUM = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_ID_PARTS = r"^([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$"
_DAY = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.[0-9]+)?)?"
    r"(?:Z|([+-])([0-9]{2}):([0-9]{2}))?)?$"
)


def count_sql(c: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({c}, '^[0-9]') THEN coalesce(TRY_CAST("
        f"regexp_extract({c}, '^[0-9]+') AS BIGINT), 9223372036854775807) ELSE 0 END)"
    )


def _prefix(c: str) -> str:
    return f"regexp_extract({c}, '^ *({_NUM})', 1)"


def amount_sql(c: str) -> str:
    return (
        f"(CASE WHEN {c} IS NULL THEN NULL WHEN {_prefix(c)} = '' THEN CAST(0 AS DECIMAL(20,6)) "
        f"ELSE CAST({_prefix(c)} AS DECIMAL(20,6)) END)"
    )


def measure_sql(c: str) -> str:
    return (
        f"(CASE WHEN {c} IS NULL THEN NULL WHEN {_prefix(c)} = '' THEN CAST(0 AS DECIMAL(38,6)) "
        f"ELSE TRY_CAST({_prefix(c)} AS DECIMAL(38,6)) END)"
    )


def label_sql(c: str) -> str:
    return (
        f"lower(trim(replace(replace(replace(replace({c}, ' -', '-'), '- ', '-'), '  ', ' '), "
        f"'demand gen', 'demandgen')))"
    )


def cid_sql(c: str) -> str:
    def part(i: int) -> str:
        return f"regexp_extract({c}, '{_ID_PARTS}', {i})"

    digits = f"({part(2)} || {part(3)})"
    lz = f"length(regexp_extract({digits}, '^(0*)', 1))"
    sig = f"regexp_extract({digits}, '^0*([0-9]*?)0*$', 1)"
    expo = f"(CASE WHEN {part(4)} = '' THEN 0 ELSE TRY_CAST({part(4)} AS INTEGER) END)"
    point = f"(length({part(2)}) + {expo} - {lz})"
    n = f"length({sig})"
    plain = (
        f"(CASE WHEN {point} <= 0 THEN '0.' || repeat('0', -{point}) || {sig} "
        f"WHEN {point} >= {n} THEN {sig} || repeat('0', {point} - {n}) "
        f"ELSE substr({sig}, 1, {point}) || '.' || substr({sig}, {point} + 1) END)"
    )
    damaged = (
        f"(regexp_full_match({c}, '{_NUM}') AND (contains({c}, '.') OR contains(lower({c}), 'e+')))"
    )
    return (
        f"(CASE WHEN {c} IS NULL THEN NULL WHEN NOT {damaged} THEN {c} "
        f"WHEN {sig} = '' THEN '0' WHEN {expo} IS NULL THEN {c} "
        f"WHEN greatest({point}, 0) > 28 OR greatest({n} - {point}, 0) > 10 THEN {c} "
        f"ELSE (CASE WHEN {part(1)} = '-' THEN '-' ELSE '' END) || {plain} END)"
    )


def day_sql(c: str) -> str:
    def g(i: int) -> str:
        return f"regexp_extract({c}, '{_DAY}', {i})"

    def gi(i: int) -> str:
        return f"(CASE WHEN {g(i)} = '' THEN 0 ELSE CAST({g(i)} AS INTEGER) END)"

    offset = f"(({gi(6)} * 3600 + {gi(7)} * 60) * (CASE WHEN {g(5)} = '-' THEN -1 ELSE 1 END))"
    seconds = f"({gi(2)} * 3600 + {gi(3)} * 60 + {gi(4)} - {offset})"
    valid = f"({gi(2)} < 24 AND {gi(3)} < 60 AND {gi(4)} < 60 AND {gi(6)} < 24 AND {gi(7)} < 60)"
    return (
        f"(CASE WHEN regexp_full_match({c}, '{_DAY}') AND {valid} THEN "
        f"CAST(TRY_CAST({g(1)} AS DATE) + CAST(floor({seconds} / 86400.0) AS INTEGER) AS DATE) END)"
    )


def ratio_sql(num: str, den: str) -> str:
    return f"(CASE WHEN {den} > 0 THEN CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) ELSE 0.0 END)"


def _mean(c: str, alias: str) -> str:
    return (
        f"CAST(sum({measure_sql(c)}) AS DOUBLE) / "
        f"CAST(nullif(count({measure_sql(c)}), 0) AS DOUBLE) AS {alias}"
    )


def _mean_rule(c: str, m: str) -> str:
    return (
        f"(CASE WHEN CAST({measure_sql(c)} AS DOUBLE) > {m} * 1.5 THEN CAST(round({m}) AS BIGINT) "
        f"ELSE {count_sql(c)} END)"
    )


def _limit_rule(c: str) -> str:
    return f"(CASE WHEN {measure_sql(c)} > 100 THEN 0 ELSE {count_sql(c)} END)"


def _flag(c: str, m: str) -> str:
    return f"CAST(CASE WHEN CAST({measure_sql(c)} AS DOUBLE) > {m} * 1.5 THEN 1 ELSE 0 END AS INTEGER)"


_LEADS_COUNTS = (
    "total_impressions",
    "total_clicks",
    "total_leads",
    "total_fake_leads",
    "total_sqls",
    "total_meeting_done",
    "total_signed_leads",
    "total_pos_lite_deals",
)
_WEB_COUNTS = (
    "nb_of_sessions",
    "nb_of_signups",
    "nb_of_orders",
    "nb_of_poslite_items_ordered",
    "nb_poslite_items_dispatched",
)


def staged_leads_sql(source: str) -> str:
    """Staged leads of one extract, means taken over that extract."""
    sources = ", ".join(f"{c} AS source_{c}" for c in _LEADS_COUNTS)
    return f"""
    SELECT {day_sql('date')} AS date, currency, country_code, {cid_sql('campaign_id')} AS campaign_id,
      {sources},
      {_mean_rule('total_impressions', 'm.m_imp')} AS total_impressions,
      {_mean_rule('total_clicks', 'm.m_clk')} AS total_clicks,
      {_limit_rule('total_leads')} AS total_leads,
      {_limit_rule('total_fake_leads')} AS total_fake_leads,
      {_limit_rule('total_sqls')} AS total_sqls,
      {_limit_rule('total_meeting_done')} AS total_meeting_done,
      {count_sql('total_signed_leads')} AS total_signed_leads,
      {count_sql('total_pos_lite_deals')} AS total_pos_lite_deals,
      {amount_sql('total_spend')} AS total_spend_eur,
      {_limit_rule('total_leads')} - {_limit_rule('total_fake_leads')} AS valid_leads
    FROM {source} CROSS JOIN (SELECT {_mean('total_impressions', 'm_imp')},
      {_mean('total_clicks', 'm_clk')} FROM {source}) m"""


def campaign_defaults_sql(staged: str) -> str:
    return f"""
    SELECT campaign_id, coalesce(max(date), DATE '1970-01-01') AS inferred_date,
      coalesce(max(country_code), 'unknown') AS inferred_country_code
    FROM {staged} GROUP BY campaign_id"""


def staged_web_sql(source: str, defaults: str) -> str:
    """Staged web orders of one extract, imputed from ``defaults``."""
    means = ", ".join(_mean(c, f"m_{i}") for i, c in enumerate(_WEB_COUNTS))
    sources = ", ".join(f"w.{c} AS source_{c}" for c in _WEB_COUNTS)
    flags = ", ".join(
        f"{_flag('w.' + c, f'm.m_{i}')} AS is_outlier_{c}" for i, c in enumerate(_WEB_COUNTS)
    )
    orders, items = count_sql("w.nb_of_orders"), count_sql("w.nb_of_poslite_items_ordered")
    return f"""
    SELECT coalesce({day_sql('w.date')}, d.inferred_date, DATE '1970-01-01') AS date,
      coalesce(nullif(trim(w.country_code), ''), d.inferred_country_code, 'unknown') AS country_code,
      {cid_sql('w.campaign_id')} AS campaign_id,
      {amount_sql('w.total_spend_eur')} AS total_spend_eur,
      {sources},
      {_mean_rule('w.nb_of_sessions', 'm.m_0')} AS nb_of_sessions,
      {_mean_rule('w.nb_of_signups', 'm.m_1')} AS nb_of_signups,
      {_limit_rule('w.nb_of_orders')} AS nb_of_orders,
      {_limit_rule('w.nb_of_poslite_items_ordered')} AS nb_of_poslite_items_ordered,
      {count_sql('w.nb_poslite_items_dispatched')} AS nb_poslite_items_dispatched,
      {flags},
      CASE WHEN {orders} >= 1 AND {items} >= {orders} THEN {orders} ELSE 0 END AS nb_of_valid_order
    FROM {source} w CROSS JOIN (SELECT {means} FROM {source}) m
    LEFT JOIN {defaults} d ON {cid_sql('w.campaign_id')} = d.campaign_id"""


_WEB_DAILY = """
    SELECT date, country_code, campaign_id,
      CAST(sum(nb_of_sessions) AS BIGINT) AS nb_of_sessions,
      CAST(sum(nb_of_signups) AS BIGINT) AS nb_of_signups,
      CAST(sum(CASE WHEN nb_of_valid_order = 1 THEN nb_of_orders ELSE 0 END) AS BIGINT) AS nb_of_orders,
      CAST(sum(CASE WHEN nb_of_valid_order = 1 THEN nb_of_poslite_items_ordered ELSE 0 END) AS BIGINT)
        AS nb_of_poslite_items_ordered,
      CAST(sum(total_spend_eur) AS DECIMAL(38,6)) AS web_spend
    FROM stg_web GROUP BY date, country_code, campaign_id"""

_LEADS_DAILY = """
    SELECT date, country_code, campaign_id,
      CAST(sum(total_impressions) AS BIGINT) AS total_impressions,
      CAST(sum(total_clicks) AS BIGINT) AS total_clicks,
      CAST(sum(total_spend_eur) AS DECIMAL(38,6)) AS leads_spend,
      CAST(sum(total_leads) AS BIGINT) AS total_leads,
      CAST(sum(total_fake_leads) AS BIGINT) AS total_fake_leads,
      CAST(sum(valid_leads) AS BIGINT) AS valid_leads,
      CAST(sum(total_sqls) AS BIGINT) AS total_sqls,
      CAST(sum(total_meeting_done) AS BIGINT) AS total_meeting_done,
      CAST(sum(total_signed_leads) AS BIGINT) AS total_signed_leads,
      CAST(sum(total_pos_lite_deals) AS BIGINT) AS total_pos_lite_deals
    FROM stg_leads GROUP BY date, country_code, campaign_id"""

_WEB_MONTHLY = """
    SELECT strftime(date, '%Y-%m') AS month, country_code, campaign_id,
      CAST(sum(total_spend_eur) AS DECIMAL(38,6)) AS web_spend,
      CAST(sum(nb_of_sessions) AS BIGINT) AS total_sessions,
      CAST(sum(nb_of_signups) AS BIGINT) AS total_signups,
      CAST(sum(nb_of_orders) AS BIGINT) AS total_orders,
      CAST(sum(nb_of_valid_order) AS BIGINT) AS total_valid_orders,
      CAST(sum(nb_of_poslite_items_ordered) AS BIGINT) AS total_items_ordered,
      CAST(sum(nb_poslite_items_dispatched) AS BIGINT) AS total_items_dispatched
    FROM stg_web GROUP BY 1, 2, 3"""

_LEADS_MONTHLY = """
    SELECT strftime(date, '%Y-%m') AS month, country_code, campaign_id,
      CAST(sum(total_spend_eur) AS DECIMAL(38,6)) AS leads_spend,
      CAST(sum(total_impressions) AS BIGINT) AS total_impressions,
      CAST(sum(total_clicks) AS BIGINT) AS total_clicks,
      CAST(sum(total_leads) AS BIGINT) AS total_leads,
      CAST(sum(valid_leads) AS BIGINT) AS total_valid_leads,
      CAST(sum(total_sqls) AS BIGINT) AS total_sqls,
      CAST(sum(total_meeting_done) AS BIGINT) AS total_meetings,
      CAST(sum(total_signed_leads) AS BIGINT) AS total_signed,
      CAST(sum(total_pos_lite_deals) AS BIGINT) AS total_deals
    FROM stg_leads GROUP BY 1, 2, 3"""

_ALIGN_DAILY = """
    SELECT coalesce(w.date, l.date) AS date, coalesce(w.country_code, l.country_code) AS country_code,
      coalesce(w.campaign_id, l.campaign_id) AS campaign_id,
      w.nb_of_sessions, w.nb_of_signups, w.nb_of_orders, w.nb_of_poslite_items_ordered, w.web_spend,
      l.total_impressions, l.total_clicks, l.leads_spend, l.total_leads, l.total_fake_leads,
      l.valid_leads, l.total_sqls, l.total_meeting_done, l.total_signed_leads, l.total_pos_lite_deals
    FROM web_daily w FULL JOIN leads_daily l
      ON w.date = l.date AND w.country_code = l.country_code AND w.campaign_id = l.campaign_id"""

_ALIGN_MONTHLY = """
    SELECT coalesce(w.month, l.month) AS month, coalesce(w.country_code, l.country_code) AS country_code,
      coalesce(w.campaign_id, l.campaign_id) AS campaign_id,
      w.web_spend, w.total_sessions, w.total_signups, w.total_orders, w.total_valid_orders,
      w.total_items_ordered, w.total_items_dispatched,
      l.leads_spend, l.total_impressions, l.total_clicks, l.total_leads, l.total_valid_leads,
      l.total_sqls, l.total_meetings, l.total_signed, l.total_deals
    FROM web_monthly w FULL JOIN leads_monthly l
      ON w.month = l.month AND w.country_code = l.country_code AND w.campaign_id = l.campaign_id"""

_CHANNEL_LABELS = ("campaign_name", "campaign_period_budget_category", "channel_3", "channel_4", "channel_5")

_CHANNEL_ROWS = f"""
    SELECT {cid_sql('campaign_id')} AS campaign_id,
      {', '.join(f"{label_sql(c)} AS {c}" for c in _CHANNEL_LABELS)}
    FROM channels"""

_CHANNEL_FILLED = """
    SELECT campaign_id, campaign_name, campaign_period_budget_category, channel_3, channel_4,
      coalesce(nullif(channel_5, ''), max(channel_5) OVER (PARTITION BY campaign_id, channel_3, channel_4))
        AS channel_5
    FROM channel_rows"""

_DIMENSION = """
    SELECT CAST(row_number() OVER (ORDER BY campaign_id NULLS FIRST, channel_3 NULLS FIRST,
        channel_4 NULLS FIRST, channel_5 NULLS FIRST) AS BIGINT) AS channel_key,
      campaign_id, channel_3, channel_4, channel_5
    FROM (SELECT DISTINCT campaign_id, channel_3, channel_4, channel_5 FROM stg_channels) t"""

_DAILY = f"""
    SELECT a.date, a.country_code, a.campaign_id, d.channel_key, d.channel_3, d.channel_4,
      coalesce(a.total_impressions, 0) AS total_impressions, coalesce(a.total_clicks, 0) AS total_clicks,
      {ratio_sql('a.total_clicks', 'a.total_impressions')} AS ctr,
      {ratio_sql('coalesce(a.web_spend, 0) + coalesce(a.leads_spend, 0)', 'a.total_clicks')} AS cpc,
      {ratio_sql('coalesce(a.web_spend, 0) + coalesce(a.leads_spend, 0)', 'a.valid_leads')} AS cpl,
      coalesce(a.nb_of_sessions, 0) AS nb_of_sessions, coalesce(a.nb_of_signups, 0) AS nb_of_signups,
      coalesce(a.nb_of_orders, 0) AS nb_of_orders,
      coalesce(a.nb_of_poslite_items_ordered, 0) AS nb_of_poslite_items_ordered,
      CAST(coalesce(a.web_spend, 0) AS DECIMAL(38,6)) AS web_spend,
      coalesce(a.valid_leads, 0) AS total_valid_leads, coalesce(a.total_sqls, 0) AS total_sqls,
      coalesce(a.total_meeting_done, 0) AS total_meeting_done,
      coalesce(a.total_signed_leads, 0) AS total_signed_leads,
      coalesce(a.total_pos_lite_deals, 0) AS total_pos_lite_deals,
      CAST(coalesce(a.leads_spend, 0) AS DECIMAL(38,6)) AS leads_spend,
      coalesce(a.nb_of_orders, 0) + coalesce(a.total_pos_lite_deals, 0) AS total_orders,
      CAST(coalesce(a.web_spend, 0) + coalesce(a.leads_spend, 0) AS DECIMAL(38,6)) AS total_spend
    FROM aligned_daily a LEFT JOIN dim d ON a.campaign_id = d.campaign_id"""

# Monthly ratios: name, numerator, denominator over the aligned monthly row.
_MONTHLY_RATIOS = (
    ("click_through_rate", "total_clicks", "total_impressions"),
    ("cost_per_click", "web_spend", "total_clicks"),
    ("cost_per_lead", "leads_spend", "total_leads"),
    ("blended_cost_per_lead", "web_spend + leads_spend", "total_leads"),
    ("cost_per_order", "leads_spend", "total_orders"),
    ("blended_cost_per_order", "web_spend + leads_spend", "total_orders"),
    ("session_to_signup_rate", "total_signups", "total_sessions"),
    ("signup_to_order_rate", "total_orders", "total_signups"),
    ("lead_conversion_rate", "total_leads", "total_clicks"),
    ("sql_conversion_rate", "total_sqls", "total_leads"),
    ("meeting_conversion_rate", "total_meetings", "total_sqls"),
    ("signed_conversion_rate", "total_signed", "total_meetings"),
    ("order_conversion_rate", "total_orders", "total_signed"),
)

_MONTHLY = f"""
    SELECT month, country_code, campaign_id,
      CAST(coalesce(web_spend, 0) + coalesce(leads_spend, 0) AS DECIMAL(38,6)) AS total_spend_eur,
      CAST(coalesce(web_spend, 0) AS DECIMAL(38,6)) AS web_spend_eur,
      CAST(coalesce(leads_spend, 0) AS DECIMAL(38,6)) AS leads_spend_eur,
      coalesce(total_sessions, 0) AS total_sessions, coalesce(total_signups, 0) AS total_signups,
      coalesce(total_impressions, 0) AS total_impressions, coalesce(total_clicks, 0) AS total_clicks,
      coalesce(total_orders, 0) AS total_orders, coalesce(total_valid_orders, 0) AS total_valid_orders,
      coalesce(total_leads, 0) AS total_leads, coalesce(total_valid_leads, 0) AS total_valid_leads,
      coalesce(total_sqls, 0) AS total_sqls, coalesce(total_meetings, 0) AS total_meetings,
      coalesce(total_signed, 0) AS total_signed, coalesce(total_deals, 0) AS total_deals,
      coalesce(total_valid_orders, 0) + coalesce(total_deals, 0) AS total_item_sold,
      {', '.join(f'{ratio_sql(n, d)} AS {name}' for name, n, d in _MONTHLY_RATIOS)}
    FROM aligned_monthly"""


def _with(**ctes: str) -> str:
    return "WITH " + ",\n".join(f"{name} AS ({body})" for name, body in ctes.items())


# Every intermediate table of a full build over the base extracts.
BUILD_CTES = _with(
    stg_leads=staged_leads_sql("leads_funnel"),
    defaults=campaign_defaults_sql("stg_leads"),
    stg_web=staged_web_sql("web_orders", "defaults"),
    channel_rows=_CHANNEL_ROWS,
    channel_filled=_CHANNEL_FILLED,
    stg_channels="SELECT DISTINCT * FROM channel_filled",
    dim=_DIMENSION,
    web_daily=_WEB_DAILY,
    leads_daily=_LEADS_DAILY,
    aligned_daily=_ALIGN_DAILY,
    daily=_DAILY,
    web_monthly=_WEB_MONTHLY,
    leads_monthly=_LEADS_MONTHLY,
    aligned_monthly=_ALIGN_MONTHLY,
    monthly=_MONTHLY,
)

# The staged funnels after an incremental run on the later extracts.
REFRESH_CTES = _with(
    stg_leads_base=staged_leads_sql("leads_funnel"),
    stg_leads_new=staged_leads_sql("leads_funnel_refresh"),
    stg_leads="""
      SELECT * FROM stg_leads_base s WHERE NOT EXISTS
        (SELECT 1 FROM stg_leads_new n WHERE n.date IS NOT DISTINCT FROM s.date)
      UNION ALL SELECT * FROM stg_leads_new""",
    defaults_base=campaign_defaults_sql("stg_leads_base"),
    stg_web_base=staged_web_sql("web_orders", "defaults_base"),
    defaults_new=campaign_defaults_sql("stg_leads"),
    stg_web_new=staged_web_sql("web_orders_refresh", "defaults_new"),
    stg_web="""
      SELECT * FROM stg_web_base s WHERE NOT EXISTS
        (SELECT 1 FROM stg_web_new n WHERE n.date IS NOT DISTINCT FROM s.date)
      UNION ALL SELECT * FROM stg_web_new""",
    channel_rows=_CHANNEL_ROWS,
    channel_filled=_CHANNEL_FILLED,
    stg_channels="SELECT DISTINCT * FROM channel_filled",
    dim=_DIMENSION,
    web_daily=_WEB_DAILY,
    leads_daily=_LEADS_DAILY,
    aligned_daily=_ALIGN_DAILY,
    daily=_DAILY,
)


def over_build(select: str) -> str:
    return f"{BUILD_CTES}\n{select}"


STAGED_LEADS_SQL = over_build("SELECT * FROM stg_leads")
STAGED_WEB_SQL = over_build("SELECT * FROM stg_web")
STAGED_CHANNELS_SQL = over_build("SELECT * FROM stg_channels")
CHANNEL_DIMENSION_SQL = over_build("SELECT * FROM dim")
DAILY_PERFORMANCE_SQL = over_build("SELECT * FROM daily")
MONTHLY_PERFORMANCE_SQL = over_build("SELECT * FROM monthly")
CAMPAIGN_DEFAULTS_SQL = over_build("SELECT * FROM defaults")
WEB_DAILY_TOTALS_SQL = over_build("SELECT * FROM web_daily")
LEADS_DAILY_TOTALS_SQL = over_build("SELECT * FROM leads_daily")
WEB_MONTHLY_TOTALS_SQL = over_build("SELECT * FROM web_monthly")
LEADS_MONTHLY_TOTALS_SQL = over_build("SELECT * FROM leads_monthly")
ALIGNED_DAILY_SQL = over_build("SELECT * FROM aligned_daily")
ALIGNED_MONTHLY_SQL = over_build("SELECT * FROM aligned_monthly")

WEB_ORDER_VIOLATIONS_SQL = over_build(
    """SELECT campaign_id, date, country_code, nb_of_sessions, nb_of_orders,
      nb_of_poslite_items_ordered, nb_of_valid_order,
      CASE WHEN nb_of_orders > nb_of_sessions THEN 'Error: Orders cannot exceed Sessions'
        ELSE 'Error: Valid Orders must have at least 1 Order and 1 Item Ordered' END AS error_message
    FROM stg_web WHERE nb_of_orders > nb_of_sessions
      OR (nb_of_valid_order = 1 AND (nb_of_orders < 1 OR nb_of_poslite_items_ordered < 1))"""
)

LEAD_VIOLATIONS_SQL = over_build(
    """SELECT campaign_id, date, country_code, total_impressions, total_clicks, total_leads,
      total_fake_leads, total_sqls, total_meeting_done, total_signed_leads, total_pos_lite_deals,
      CASE WHEN total_clicks > total_impressions THEN 'Error: Total Clicks cannot exceed Total Impressions'
        ELSE 'Error: Fake Leads cannot exceed Total Leads' END AS error_message
    FROM stg_leads WHERE total_clicks > total_impressions OR total_fake_leads > total_leads"""
)

REFRESHED_STAGED_LEADS_SQL = f"{REFRESH_CTES}\nSELECT * FROM stg_leads"
REFRESHED_STAGED_WEB_SQL = f"{REFRESH_CTES}\nSELECT * FROM stg_web"
INCREMENTAL_DAILY_SQL = f"{REFRESH_CTES}\nSELECT * FROM daily"


# -- row-level rules --------------------------------------------------------------------

NORMALIZED_LABELS_SQL = (
    "SELECT campaign_id, "
    + ", ".join(f"{label_sql(c)} AS {c}" for c in _CHANNEL_LABELS)
    + " FROM channels"
)

COERCED_COUNTS_SQL = (
    "SELECT " + ", ".join(f"{count_sql(c)} AS {c}" for c in _LEADS_COUNTS) + " FROM leads_funnel"
)

CANONICAL_IDS_SQL = f"""
SELECT raw_campaign_id, {cid_sql('raw_campaign_id')} AS campaign_id FROM (
  SELECT campaign_id AS raw_campaign_id FROM channels UNION SELECT campaign_id FROM leads_funnel
  UNION SELECT campaign_id FROM web_orders) t WHERE raw_campaign_id IS NOT NULL"""

SPEND_AMOUNTS_SQL = f"""
SELECT raw_value, {amount_sql('raw_value')} AS amount FROM (
  SELECT total_spend AS raw_value FROM leads_funnel UNION SELECT total_spend_eur FROM web_orders) t
WHERE raw_value IS NOT NULL"""

FUNNEL_DAYS_SQL = f"""
SELECT raw_date, {day_sql('raw_date')} AS day FROM (
  SELECT date AS raw_date FROM leads_funnel UNION SELECT date FROM web_orders) t
WHERE raw_date IS NOT NULL"""

MONTH_BUCKETS_SQL = over_build(
    """SELECT date, strftime(date, '%Y-%m') AS month FROM (
      SELECT date FROM stg_leads UNION SELECT date FROM stg_web) t"""
)

LIMIT_RULE_COUNTS_SQL = (
    "SELECT "
    + ", ".join(
        f"{_limit_rule(c)} AS {c}"
        for c in ("total_leads", "total_fake_leads", "total_sqls", "total_meeting_done")
    )
    + " FROM leads_funnel"
)

MEAN_RULE_COUNTS_SQL = f"""
SELECT {_mean_rule('total_impressions', 'm.m_imp')} AS total_impressions,
  {_mean_rule('total_clicks', 'm.m_clk')} AS total_clicks
FROM leads_funnel CROSS JOIN (SELECT {_mean('total_impressions', 'm_imp')},
  {_mean('total_clicks', 'm_clk')} FROM leads_funnel) m"""

WEB_OUTLIER_FLAGS_SQL = (
    "SELECT "
    + ", ".join(f"{_flag(c, f'm.m_{i}')} AS is_outlier_{c}" for i, c in enumerate(_WEB_COUNTS))
    + " FROM web_orders CROSS JOIN (SELECT "
    + ", ".join(_mean(c, f"m_{i}") for i, c in enumerate(_WEB_COUNTS))
    + " FROM web_orders) m"
)

VALID_ORDERS_SQL = over_build("SELECT nb_of_valid_order FROM stg_web")
VALID_LEADS_SQL = over_build("SELECT total_leads, total_fake_leads, valid_leads FROM stg_leads")
FILLED_CHANNEL_5_SQL = over_build("SELECT campaign_id, channel_3, channel_4, channel_5 FROM channel_filled")

IMPUTED_WEB_SQL = over_build(
    f"""SELECT w.date AS raw_date, w.country_code AS raw_country_code,
      {cid_sql('w.campaign_id')} AS campaign_id,
      coalesce({day_sql('w.date')}, d.inferred_date, DATE '1970-01-01') AS date,
      coalesce(nullif(trim(w.country_code), ''), d.inferred_country_code, 'unknown') AS country_code
    FROM web_orders w LEFT JOIN defaults d ON {cid_sql('w.campaign_id')} = d.campaign_id"""
)

ATTACHED_CHANNELS_SQL = over_build(
    """SELECT a.date, a.country_code, a.campaign_id, a.web_spend, a.leads_spend,
      d.channel_key, d.channel_3, d.channel_4, d.channel_5
    FROM aligned_daily a LEFT JOIN dim d ON a.campaign_id = d.campaign_id"""
)

CTR_DAILY_SQL = over_build(
    f"SELECT date, country_code, campaign_id, {ratio_sql('total_clicks', 'total_impressions')} AS ctr "
    "FROM aligned_daily"
)
CPC_DAILY_SQL = over_build(
    f"SELECT date, country_code, campaign_id, "
    f"{ratio_sql('coalesce(web_spend, 0) + coalesce(leads_spend, 0)', 'total_clicks')} AS cpc "
    "FROM aligned_daily"
)
CPL_DAILY_SQL = over_build(
    f"SELECT date, country_code, campaign_id, "
    f"{ratio_sql('coalesce(web_spend, 0) + coalesce(leads_spend, 0)', 'valid_leads')} AS cpl "
    "FROM aligned_daily"
)

MONTHLY_RATIO_SQL = {
    name: over_build(
        f"SELECT month, country_code, campaign_id, {ratio_sql(num, den)} AS {name} FROM aligned_monthly"
    )
    for name, num, den in _MONTHLY_RATIOS
}

# -- builds ------------------------------------------------------------------------------

DATA_TEST_RESULTS_SQL = over_build(
    """SELECT 'web_orders_constraints' AS test_name, CAST(count(*) AS BIGINT) AS failures,
      CASE WHEN count(*) = 0 THEN 'pass' ELSE 'fail' END AS status
    FROM stg_web WHERE nb_of_orders > nb_of_sessions
      OR (nb_of_valid_order = 1 AND (nb_of_orders < 1 OR nb_of_poslite_items_ordered < 1))
    UNION ALL
    SELECT 'leads_funnel_constraints', CAST(count(*) AS BIGINT),
      CASE WHEN count(*) = 0 THEN 'pass' ELSE 'fail' END
    FROM stg_leads WHERE total_clicks > total_impressions OR total_fake_leads > total_leads"""
)

RAW_SNAPSHOT_COUNTS_SQL = """
SELECT 'raw_channels' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM channels
UNION ALL SELECT 'raw_leads_funnel', count(*) FROM leads_funnel
UNION ALL SELECT 'raw_web_orders', count(*) FROM web_orders"""

FULL_REFRESH_COUNTS_SQL = over_build(
    """SELECT 'raw_channels' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM channels
    UNION ALL SELECT 'raw_leads_funnel', count(*) FROM leads_funnel
    UNION ALL SELECT 'raw_web_orders', count(*) FROM web_orders
    UNION ALL SELECT 'stg_channels', count(*) FROM stg_channels
    UNION ALL SELECT 'stg_leads_funnel', count(*) FROM stg_leads
    UNION ALL SELECT 'stg_web_orders', count(*) FROM stg_web
    UNION ALL SELECT 'dim_channels', count(*) FROM dim
    UNION ALL SELECT 'fct_performance_daily', count(*) FROM daily
    UNION ALL SELECT 'fct_performance_monthly', count(*) FROM monthly"""
)

CSV_EXTRACT_SQL = """
SELECT date, country_code, campaign_id, total_spend_eur, nb_of_sessions, nb_of_signups,
  nb_of_orders, nb_of_poslite_items_ordered, nb_poslite_items_dispatched, loaded_at FROM web_orders"""

# -- reports -----------------------------------------------------------------------------

CHANNEL_PERFORMANCE_DAILY_SQL = over_build(
    f"""SELECT date, channel_3, channel_4, CAST(sum(total_spend) AS DECIMAL(38,6)) AS total_spend,
      CAST(sum(total_impressions) AS BIGINT) AS total_impressions,
      CAST(sum(total_clicks) AS BIGINT) AS total_clicks,
      CAST(sum(total_valid_leads) AS BIGINT) AS total_valid_leads,
      CAST(sum(total_orders) AS BIGINT) AS total_orders,
      {ratio_sql('sum(total_clicks)', 'sum(total_impressions)')} AS ctr
    FROM daily GROUP BY date, channel_3, channel_4"""
)

_COUNTRY_SUMS = (
    "total_sessions",
    "total_signups",
    "total_orders",
    "total_impressions",
    "total_clicks",
    "total_leads",
    "total_valid_leads",
    "total_sqls",
    "total_meetings",
    "total_signed",
    "total_deals",
)

COUNTRY_FUNNEL_MONTHLY_SQL = over_build(
    "SELECT month, country_code, CAST(sum(total_spend_eur) AS DECIMAL(38,6)) AS total_spend_eur, "
    + ", ".join(f"CAST(sum({c}) AS BIGINT) AS {c}" for c in _COUNTRY_SUMS)
    + f""", {ratio_sql('sum(total_signups)', 'sum(total_sessions)')} AS session_to_signup_rate,
      {ratio_sql('sum(total_leads)', 'sum(total_clicks)')} AS lead_conversion_rate,
      {ratio_sql('sum(total_sqls)', 'sum(total_leads)')} AS sql_conversion_rate,
      {ratio_sql('sum(total_signed)', 'sum(total_meetings)')} AS signed_conversion_rate,
      {ratio_sql('sum(total_spend_eur)', 'sum(total_leads)')} AS blended_cost_per_lead
    FROM monthly GROUP BY month, country_code"""
)

TOP_CAMPAIGNS_SQL = over_build(
    """SELECT month, CAST(rank AS INTEGER) AS rank, campaign_id, total_spend_eur FROM (
      SELECT month, campaign_id, total_spend_eur,
        row_number() OVER (PARTITION BY month ORDER BY total_spend_eur DESC, campaign_id) AS rank
      FROM (SELECT month, campaign_id, CAST(sum(total_spend_eur) AS DECIMAL(38,6)) AS total_spend_eur
            FROM monthly WHERE month IS NOT NULL AND campaign_id IS NOT NULL GROUP BY 1, 2) s) r
    WHERE rank <= 10"""
)

ORPHAN_CAMPAIGNS_SQL = over_build(
    """SELECT campaign_id, CAST(sum(w) AS BIGINT) AS web_rows, CAST(sum(l) AS BIGINT) AS leads_rows,
      CAST(coalesce(sum(s), 0) AS DECIMAL(38,6)) AS total_spend
    FROM (SELECT campaign_id, 1 AS w, 0 AS l, total_spend_eur AS s FROM stg_web
          UNION ALL SELECT campaign_id, 0, 1, total_spend_eur FROM stg_leads) t
    WHERE campaign_id IS NOT NULL
      AND campaign_id NOT IN (SELECT campaign_id FROM stg_channels WHERE campaign_id IS NOT NULL)
    GROUP BY campaign_id"""
)

MULTI_CHANNEL_CAMPAIGNS_SQL = over_build(
    """SELECT campaign_id, CAST(count(*) AS BIGINT) AS channel_rows,
      CAST(count(DISTINCT channel_4) AS BIGINT) AS distinct_channel_4
    FROM dim GROUP BY campaign_id HAVING count(*) >= 2"""
)

VIOLATION_SUMMARY_SQL = over_build(
    """SELECT test_name, date, error_message, CAST(count(*) AS BIGINT) AS violations FROM (
      SELECT 'web_orders_constraints' AS test_name, date,
        CASE WHEN nb_of_orders > nb_of_sessions THEN 'Error: Orders cannot exceed Sessions'
          ELSE 'Error: Valid Orders must have at least 1 Order and 1 Item Ordered' END AS error_message
      FROM stg_web WHERE nb_of_orders > nb_of_sessions
        OR (nb_of_valid_order = 1 AND (nb_of_orders < 1 OR nb_of_poslite_items_ordered < 1))
      UNION ALL
      SELECT 'leads_funnel_constraints', date,
        CASE WHEN total_clicks > total_impressions THEN 'Error: Total Clicks cannot exceed Total Impressions'
          ELSE 'Error: Fake Leads cannot exceed Total Leads' END
      FROM stg_leads WHERE total_clicks > total_impressions OR total_fake_leads > total_leads) v
    GROUP BY 1, 2, 3"""
)

DAILY_MONTHLY_RECONCILIATION_SQL = over_build(
    """SELECT month, country_code, campaign_id, daily_spend, monthly_spend,
      CAST(daily_spend - monthly_spend AS DECIMAL(38,6)) AS difference FROM (
      SELECT coalesce(d.month, m.month) AS month, coalesce(d.country_code, m.country_code) AS country_code,
        coalesce(d.campaign_id, m.campaign_id) AS campaign_id,
        CAST(coalesce(d.s, 0) AS DECIMAL(38,6)) AS daily_spend,
        CAST(coalesce(m.s, 0) AS DECIMAL(38,6)) AS monthly_spend
      FROM (SELECT strftime(date, '%Y-%m') AS month, country_code, campaign_id, sum(total_spend) AS s
            FROM daily WHERE date IS NOT NULL AND country_code IS NOT NULL AND campaign_id IS NOT NULL
            GROUP BY 1, 2, 3) d
      FULL JOIN (SELECT month, country_code, campaign_id, sum(total_spend_eur) AS s FROM monthly
            WHERE month IS NOT NULL AND country_code IS NOT NULL AND campaign_id IS NOT NULL
            GROUP BY 1, 2, 3) m
        ON d.month = m.month AND d.country_code = m.country_code AND d.campaign_id = m.campaign_id) t
    WHERE daily_spend <> monthly_spend"""
)

MONTH_TO_DATE_SPEND_SQL = over_build(
    """SELECT campaign_id, date, day_spend, CAST(sum(day_spend) OVER (
        PARTITION BY campaign_id, strftime(date, '%Y-%m') ORDER BY date) AS DECIMAL(38,6)) AS mtd_spend
    FROM (SELECT campaign_id, date,
            CAST(sum(coalesce(web_spend, 0) + coalesce(leads_spend, 0)) AS DECIMAL(38,6)) AS day_spend
          FROM aligned_daily WHERE date IS NOT NULL AND campaign_id IS NOT NULL GROUP BY 1, 2) t"""
)

WEEKLY_SPEND_CHANGE_SQL = over_build(
    """, weekly AS (
      SELECT country_code, CAST(date_trunc('week', date) AS DATE) AS week_start,
        CAST(sum(coalesce(total_spend_eur, 0)) AS DECIMAL(38,6)) AS spend
      FROM (SELECT date, country_code, total_spend_eur FROM stg_web
            UNION ALL SELECT date, country_code, total_spend_eur FROM stg_leads) t
      WHERE date IS NOT NULL AND country_code IS NOT NULL GROUP BY 1, 2)
    SELECT w.country_code, w.week_start, w.spend, p.spend AS prev_spend,
      CASE WHEN p.spend > 0 THEN CAST(w.spend - p.spend AS DOUBLE) / CAST(p.spend AS DOUBLE) END AS change
    FROM weekly w LEFT JOIN weekly p
      ON w.country_code = p.country_code AND w.week_start = p.week_start + 7""".lstrip()
)

CAMPAIGN_DAY_GAPS_SQL = over_build(
    """SELECT s.campaign_id, CAST(g.d AS DATE) AS missing_date
    FROM (SELECT campaign_id, min(date) AS lo, max(date) AS hi FROM stg_leads
          WHERE campaign_id IS NOT NULL AND date IS NOT NULL GROUP BY 1) s,
      generate_series(s.lo, s.hi, INTERVAL 1 DAY) AS g(d)
    WHERE NOT EXISTS (SELECT 1 FROM stg_leads l WHERE l.campaign_id = s.campaign_id
                      AND l.date = CAST(g.d AS DATE))"""
)

CURRENCY_MISMATCH_SQL = over_build(
    """SELECT upper(trim(country_code)) AS country, currency, CAST(count(*) AS BIGINT) AS rows,
      CAST(sum(coalesce(total_spend_eur, 0)) AS DECIMAL(38,6)) AS spend
    FROM stg_leads
    WHERE upper(trim(country_code)) IN ('IE', 'ES', 'GB', 'CH')
      AND (upper(trim(currency)) IS NULL OR upper(trim(currency)) <> CASE upper(trim(country_code))
           WHEN 'IE' THEN 'EUR' WHEN 'ES' THEN 'EUR' WHEN 'GB' THEN 'GBP' ELSE 'CHF' END)
    GROUP BY 1, 2"""
)

LATE_ARRIVALS_SQL = f"""
SELECT table_name, day, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE lag > 3 * 86400000000) AS BIGINT) AS late_rows,
  CAST(floor(max(lag) / 3600000000) AS BIGINT) AS max_lag_hours
FROM (SELECT table_name, day, epoch_us(loaded_at) - epoch_us(CAST(day AS TIMESTAMP)) AS lag FROM (
  SELECT 'web_orders' AS table_name, {day_sql('date')} AS day, loaded_at FROM web_orders
  UNION ALL SELECT 'leads_funnel', {day_sql('date')}, loaded_at FROM leads_funnel) r
  WHERE day IS NOT NULL) t
GROUP BY 1, 2"""

CAMPAIGN_LIFETIME_SQL = over_build(
    """SELECT campaign_id, min(month) AS first_month, max(month) AS last_month,
      CAST(count(DISTINCT month) AS BIGINT) AS active_months,
      CAST(sum(total_spend_eur) AS DECIMAL(38,6)) AS total_spend,
      CAST(sum(total_item_sold) AS BIGINT) AS total_item_sold,
      CASE WHEN sum(total_item_sold) > 0
        THEN CAST(sum(total_spend_eur) AS DOUBLE) / CAST(sum(total_item_sold) AS DOUBLE) END AS cost_per_sale
    FROM monthly WHERE campaign_id IS NOT NULL AND month IS NOT NULL GROUP BY campaign_id"""
)

CAMPAIGN_ID_VARIANTS_SQL = f"""
SELECT {cid_sql('raw')} AS campaign_id, CAST(count(DISTINCT raw) AS BIGINT) AS variants,
  CAST(count(*) AS BIGINT) AS raw_rows
FROM (SELECT campaign_id AS raw FROM channels UNION ALL SELECT campaign_id FROM leads_funnel
      UNION ALL SELECT campaign_id FROM web_orders) t
WHERE raw IS NOT NULL GROUP BY 1 HAVING count(DISTINCT raw) > 1"""

REPEATED_RAW_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows,
      CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS distinct_rows,
      CAST((SELECT count(*) FROM (SELECT *, count(*) AS copies FROM {t} GROUP BY ALL)
        WHERE copies > 1) AS BIGINT) AS repeated_groups,
      CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS extra_copies
    FROM {t}"""
    for t in ("channels", "leads_funnel", "web_orders", "leads_funnel_refresh", "web_orders_refresh")
)

_AUDIT = {
    "web_orders": (_WEB_COUNTS, "total_spend_eur"),
    "leads_funnel": (_LEADS_COUNTS, "total_spend"),
}

CLEANING_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows,
      CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows,
      CAST(count(*) FILTER (WHERE regexp_full_match({c}, ' *')) AS BIGINT) AS blank_rows,
      CAST(count(*) FILTER (WHERE NOT regexp_full_match({c}, ' *')
        AND NOT regexp_full_match({c}, '{'[0-9]+' if c != spend else _NUM}')) AS BIGINT) AS unreadable_rows
    FROM {t}"""
    for t, (counts, spend) in _AUDIT.items()
    for c in (*counts, spend)
)

_OUTLIER_COLUMNS = (
    ("web_orders", "nb_of_sessions", "mean"),
    ("web_orders", "nb_of_signups", "mean"),
    ("web_orders", "nb_of_orders", "limit"),
    ("web_orders", "nb_of_poslite_items_ordered", "limit"),
    ("leads_funnel", "total_impressions", "mean"),
    ("leads_funnel", "total_clicks", "mean"),
    ("leads_funnel", "total_leads", "limit"),
    ("leads_funnel", "total_fake_leads", "limit"),
    ("leads_funnel", "total_sqls", "limit"),
    ("leads_funnel", "total_meeting_done", "limit"),
)


def _outlier_share(t: str, c: str, rule: str) -> str:
    threshold = (
        f"(SELECT 1.5 * CAST(sum({measure_sql(c)}) AS DOUBLE) / CAST(nullif(count({measure_sql(c)}), 0) AS DOUBLE) FROM {t})"
        if rule == "mean"
        else "100.0"
    )
    return f"""SELECT '{t}' AS table_name, '{c}' AS column_name, '{rule}' AS rule,
      CAST({threshold} AS DOUBLE) AS threshold, CAST(count(*) AS BIGINT) AS rows,
      CAST(count(*) FILTER (WHERE CAST({measure_sql(c)} AS DOUBLE) > {threshold}) AS BIGINT) AS outlier_rows,
      {ratio_sql(f"count(*) FILTER (WHERE CAST({measure_sql(c)} AS DOUBLE) > {threshold})", 'count(*)')} AS share
    FROM {t}"""


OUTLIER_SHARE_SQL = "\nUNION ALL\n".join(_outlier_share(t, c, r) for t, c, r in _OUTLIER_COLUMNS)

# -- streams (their final state equals a batch computation) ------------------------------

STREAMED_WEB_TOTALS_SQL = f"""
SELECT date, country_code, campaign_id, CAST(sum(sessions) AS BIGINT) AS sessions,
  CAST(sum(signups) AS BIGINT) AS signups, CAST(sum(orders) AS BIGINT) AS orders,
  CAST(sum(spend) AS DECIMAL(38,6)) AS spend
FROM (SELECT {day_sql('date')} AS date, nullif(trim(country_code), '') AS country_code,
        {cid_sql('campaign_id')} AS campaign_id, {count_sql('nb_of_sessions')} AS sessions,
        {count_sql('nb_of_signups')} AS signups, {_limit_rule('nb_of_orders')} AS orders,
        {amount_sql('total_spend_eur')} AS spend FROM web_orders) t
GROUP BY 1, 2, 3"""

STREAMED_QUARANTINE_SQL = f"""
SELECT campaign_id, date, country_code, impressions, clicks, leads, fake_leads,
  CASE WHEN clicks > impressions THEN 'Error: Total Clicks cannot exceed Total Impressions'
    ELSE 'Error: Fake Leads cannot exceed Total Leads' END AS error_message, loaded_at
FROM (SELECT {cid_sql('campaign_id')} AS campaign_id, {day_sql('date')} AS date, country_code,
        {count_sql('total_impressions')} AS impressions, {count_sql('total_clicks')} AS clicks,
        {_limit_rule('total_leads')} AS leads, {_limit_rule('total_fake_leads')} AS fake_leads, loaded_at
      FROM leads_funnel) t
WHERE clicks > impressions OR fake_leads > leads"""

STREAMED_DEDUP_SQL = """
SELECT DISTINCT date, currency, country_code, campaign_id, total_impressions, total_clicks, total_leads,
  total_fake_leads, total_sqls, total_meeting_done, total_signed_leads, total_pos_lite_deals,
  total_spend, loaded_at FROM leads_funnel"""

HEAVY_CAMPAIGNS_SQL = f"""
SELECT campaign_id, CAST(count(*) AS BIGINT) AS est_rows
FROM (SELECT {cid_sql('campaign_id')} AS campaign_id FROM leads_funnel) t
WHERE campaign_id IS NOT NULL GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM leads_funnel)"""


# -- configured rules, changes over time, dashboards ---------------------------------------


def _configured(c: str, threshold: str, replacement: str) -> tuple[str, str]:
    """A count under one rule, and whether the rule replaced it."""
    fires = f"(CAST({measure_sql(c)} AS DOUBLE) > {threshold})"
    return (
        f"CASE WHEN {fires} THEN {replacement} ELSE {count_sql(c)} END AS {c}",
        f"CASE WHEN {fires} THEN 1 ELSE 0 END",
    )


_CONFIGURED = {
    "total_impressions": _configured("total_impressions", "1.5 * m_country", "CAST(round(m_country) AS BIGINT)"),
    "total_clicks": _configured("total_clicks", "3 * m_clicks", "CAST(round(m_clicks) AS BIGINT)"),
    "total_leads": _configured("total_leads", "100", "0"),
    "total_sqls": _configured("total_sqls", "50", "0"),
}

CONFIGURED_OUTLIERS_SQL = f"""
WITH rows AS (SELECT * REPLACE (nullif(upper(trim(country_code)), '') AS country_code) FROM leads_funnel)
SELECT {cid_sql('campaign_id')} AS campaign_id, rows.country_code,
  {', '.join(_CONFIGURED[c][0] if c in _CONFIGURED else f'{count_sql(c)} AS {c}' for c in _LEADS_COUNTS)},
  CAST({' + '.join(hit for _, hit in _CONFIGURED.values())} AS INTEGER) AS rules_fired
FROM rows JOIN (SELECT country_code, {_mean('total_impressions', 'm_country')} FROM rows GROUP BY 1) m
    ON m.country_code IS NOT DISTINCT FROM rows.country_code
  CROSS JOIN (SELECT {_mean('total_clicks', 'm_clicks')} FROM rows) c"""


def _changes(table: str, sales: str) -> str:
    def totals(source: str) -> str:
        return (
            f"SELECT date, count(*) AS n, coalesce(sum(total_spend_eur), 0) AS spend, sum({sales}) AS sales "
            f"FROM {source} GROUP BY date"
        )

    figures = []
    for name, column, kind in (("rows", "n", "BIGINT"), ("spend", "spend", "DECIMAL(38,6)"), ("sales", "sales", "BIGINT")):
        old = f"coalesce(b.{column}, 0)"
        for suffix, value in (("before", old), ("after", f"a.{column}"), ("change", f"a.{column} - {old}")):
            figures.append(f"CAST({value} AS {kind}) AS {name}_{suffix}")
    short = "stg_leads" if "leads" in table else "stg_web"
    return (
        f"SELECT '{table}' AS table_name, a.date, {', '.join(figures)} FROM ({totals(short + '_new')}) a "
        f"LEFT JOIN ({totals(short + '_base')}) b ON a.date IS NOT DISTINCT FROM b.date"
    )


REFRESH_CHANGES_SQL = (
    f"{REFRESH_CTES}\n{_changes('stg_leads_funnel', 'total_pos_lite_deals')}\n"
    f"UNION ALL {_changes('stg_web_orders', 'nb_of_valid_order')}"
)

_LOADED = "strftime(loaded_at AT TIME ZONE 'UTC', '%Y-%m')"

RESTATEMENT_HISTORY_SQL = f"""
WITH rows AS (
  SELECT strftime({day_sql('date')}, '%Y-%m') AS month, {_LOADED} AS load_month,
    coalesce({amount_sql('total_spend')}, 0) AS spend,
    {_limit_rule('total_leads')} - {_limit_rule('total_fake_leads')} AS valid_leads,
    {count_sql('total_pos_lite_deals')} AS sales FROM leads_funnel
  UNION ALL SELECT strftime({day_sql('date')}, '%Y-%m'), {_LOADED}, coalesce({amount_sql('total_spend_eur')}, 0), 0,
    CASE WHEN {count_sql('nb_of_orders')} >= 1
      AND {count_sql('nb_of_poslite_items_ordered')} >= {count_sql('nb_of_orders')}
      THEN {count_sql('nb_of_orders')} ELSE 0 END FROM web_orders),
loads AS (SELECT DISTINCT month, load_month FROM rows),
known AS (SELECT l.month, l.load_month, count(*) AS n, sum(r.spend) AS spend, sum(r.valid_leads) AS leads, sum(r.sales) AS sales
  FROM loads l JOIN rows r ON r.month IS NOT DISTINCT FROM l.month AND r.load_month <= l.load_month GROUP BY 1, 2),
whole AS (SELECT month, sum(spend) AS spend FROM rows GROUP BY 1)
SELECT known.month, load_month, CAST(n AS BIGINT) AS rows_known, CAST(known.spend AS DECIMAL(38,6)) AS spend,
  CAST(leads AS BIGINT) AS valid_leads, CAST(sales AS BIGINT) AS sales,
  {ratio_sql('known.spend', 'whole.spend')} AS spend_share
FROM known JOIN whole ON known.month IS NOT DISTINCT FROM whole.month"""

SALES_CYCLE_SQL = over_build(
    f"""SELECT campaign_id, date, CAST(leads AS BIGINT) AS valid_leads_14d,
      CASE WHEN over THEN CAST(deals AS BIGINT) END AS deals_next_14d,
      CASE WHEN over THEN {ratio_sql('deals', 'leads')} END AS conversion_rate
    FROM (SELECT d.campaign_id, d.date,
        d.date + 14 <= (SELECT max(date) FROM leads_daily) AS over,
        sum(o.valid_leads) FILTER (WHERE o.date <= d.date) AS leads,
        coalesce(sum(o.total_pos_lite_deals) FILTER (WHERE o.date > d.date), 0) AS deals
      FROM (SELECT DISTINCT campaign_id, date FROM leads_daily WHERE date IS NOT NULL) d
      JOIN leads_daily o ON o.campaign_id IS NOT DISTINCT FROM d.campaign_id
        AND o.date BETWEEN d.date - 13 AND d.date + 14
      GROUP BY d.campaign_id, d.date) t"""
)

_GROUPED = """(SELECT monthly.*, channel_3 FROM monthly LEFT JOIN (SELECT campaign_id, min(channel_3) AS channel_3
      FROM dim WHERE channel_3 <> '' GROUP BY 1) c USING (campaign_id))"""

DASHBOARD_CUBE_SQL = over_build(
    f"""SELECT month, country_code, channel_3, CAST(grouping(month) AS INTEGER) AS all_months,
      CAST(grouping(country_code) AS INTEGER) AS all_countries, CAST(grouping(channel_3) AS INTEGER) AS all_channels,
      CAST(sum(total_spend_eur) AS DECIMAL(38,6)) AS total_spend_eur,
      CAST(sum(total_valid_leads) AS BIGINT) AS total_valid_leads, CAST(sum(total_item_sold) AS BIGINT) AS total_item_sold,
      CAST(count(DISTINCT campaign_id) AS BIGINT) AS campaigns,
      {ratio_sql('sum(total_spend_eur)', 'sum(total_item_sold)')} AS cost_per_sale
    FROM {_GROUPED} g GROUP BY CUBE (month, country_code, channel_3)"""
)

CHANNEL_SPEND_SHARE_SQL = over_build(
    f"""SELECT month, campaign_id, channel_3, spend, CAST(channel_spend AS DECIMAL(38,6)) AS channel_spend,
      {ratio_sql('spend', 'channel_spend')} AS campaign_share, {ratio_sql('channel_spend', 'month_spend')} AS channel_share
    FROM (SELECT *, sum(spend) OVER (PARTITION BY month, channel_3) AS channel_spend,
        sum(spend) OVER (PARTITION BY month) AS month_spend
      FROM (SELECT month, campaign_id, channel_3, CAST(sum(total_spend_eur) AS DECIMAL(38,6)) AS spend
        FROM {_GROUPED} g GROUP BY 1, 2, 3) s) t"""
)

_STAGES = (
    ("leads", ("impressions", "clicks", "leads", "sqls", "meetings", "signed", "deals")),
    ("web", ("sessions", "signups", "orders")),
)

STAGE_DROPOFF_SQL = over_build(
    "\nUNION ALL ".join(
        f"SELECT month, country_code, '{funnel}' AS funnel, '{a}' AS from_stage, '{b}' AS to_stage, "
        f"CAST(sum(total_{a}) AS BIGINT) AS from_count, CAST(sum(total_{b}) AS BIGINT) AS to_count, "
        f"CAST(sum(total_{a}) - sum(total_{b}) AS BIGINT) AS lost, "
        f"{ratio_sql(f'(sum(total_{a}) - sum(total_{b}))', f'sum(total_{a})')} AS loss_rate "
        "FROM monthly GROUP BY month, country_code"
        for funnel, stages in _STAGES
        for a, b in zip(stages, stages[1:])
    )
)
