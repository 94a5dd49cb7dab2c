"""Reference SQL (DuckDB dialect) stating what several jobs return, used to test them.

Input tables are views named as the tables (``products``, ``promos``, ...). Each constant is an
independent statement of a job's result, written from the job's specification rather than from
its Spark code. Float division and rounding are spelled out where the engines differ: DuckDB's
``round`` works on the binary value, so two-digit rounding goes through the decimal text of the
number, as the Spark jobs do.
"""

from __future__ import annotations

from pricewright.config import (
    AUTUMN_WINTER_MONTHS,
    MARKETS,
    PRICE_BOOK_COLUMNS,
    SPRING_SUMMER_MONTHS,
)

CALC = "DATE '2026-02-03'"
BOOKS = ", ".join(f"'{book}'" for book, _ in PRICE_BOOK_COLUMNS)


def _nan_null(x: str) -> str:
    return f"(CASE WHEN isnan(({x})::DOUBLE) THEN NULL ELSE ({x})::DOUBLE END)"


def _fdiv(a: str, b: str) -> str:
    """Float division: x/0 is +/-infinity by the sign of x, 0/0 and NaN are NULL."""
    return _nan_null(f"CASE WHEN ({b}) = 0 THEN (CASE WHEN ({a}) > 0 THEN 'inf'::DOUBLE "
                     f"WHEN ({a}) < 0 THEN '-inf'::DOUBLE END) ELSE ({a})::DOUBLE / ({b}) END")


def _sdiv(a: str, b: str) -> str:
    """SQL division: NULL on a zero divisor."""
    return _nan_null(f"({a})::DOUBLE / NULLIF(({b})::DOUBLE, 0)")


def _round0(x: str) -> str:
    return f"round(({x})::DOUBLE)"


def _round2(x: str) -> str:
    return f"CAST(round(CAST(CAST(({x})::DOUBLE AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE)"


def _date10(x: str) -> str:
    return f"CAST(try_strptime(substr({x}, 1, 10), '%Y-%m-%d') AS DATE)"


PRODUCTS_INTAKE = f"""
SELECT *, CASE WHEN season = 'SS26' THEN 'new' WHEN season = 'AW25' THEN 'current'
               WHEN season = 'SS25' THEN 'last' ELSE 'old' END AS segment
FROM (SELECT *, {_date10('publishing_date')} AS publishing_day FROM products
      WHERE season IS DISTINCT FROM 'AW26' AND season_group IS DISTINCT FROM '4. Restricted'
        AND brand IS DISTINCT FROM 'Torvane Outlet')
WHERE date_diff('day', publishing_day, {CALC}) > 14 AND season IS DISTINCT FROM 'CO'
"""

CARRYOVERS_INTAKE = f"""
SELECT * REPLACE (coalesce(received_lm, 0) AS received_lm, coalesce(returned_lm, 0) AS returned_lm,
                  coalesce(sold_lm, 0) AS sold_lm)
FROM (SELECT *, {_date10('publishing_date')} AS publishing_day, {_date10('avg_ops_date')} AS ops_day
      FROM carryovers
      WHERE season_group IS DISTINCT FROM '4. Restricted' AND brand IS DISTINCT FROM 'Torvane Outlet')
WHERE date_diff('day', publishing_day, {CALC}) > 14
"""

CATALOGUE_ROWS = """
SELECT 'products' AS source, sku, brand, season, NULL::VARCHAR AS last_season, season_group,
       NULL::VARCHAR AS co_status, available_qty, eur_cost_price, net_whs_value, pb_im
FROM products
UNION ALL
SELECT 'carryovers', sku, brand, season, last_season, season_group, co_status, available_qty,
       eur_cost_price, net_whs_value, pb_im
FROM carryovers
"""

CATALOGUE_INTAKE_SQL = f"""
SELECT sku, brand, season, season_group, subcat, subcat_merch, publishing_day, available_qty,
       eur_cost_price, net_whs_value, pb_im, pb_row1, segment
FROM ({PRODUCTS_INTAKE})
"""

CARRYOVER_INTAKE_SQL = f"""
SELECT sku, brand, season, last_season, season_group, co_status, publishing_day, available_qty,
       eur_cost_price, pb_im, received_lm, returned_lm, sold_lm, ops_day
FROM ({CARRYOVERS_INTAKE})
"""

PROMO_FLAGS_SQL = """
WITH skus AS (SELECT sku FROM products WHERE sku IS NOT NULL
              UNION SELECT sku FROM carryovers WHERE sku IS NOT NULL),
     counts AS (SELECT sku, count(*) AS n FROM promos WHERE sku IS NOT NULL GROUP BY sku),
     excluded AS (SELECT DISTINCT sku FROM promo_exclusions WHERE sku IS NOT NULL)
SELECT s.sku, coalesce(c.n, 0)::BIGINT AS promo_rows,
       CASE WHEN coalesce(c.n, 0) > 0 THEN 'Y' ELSE 'N' END AS in_promo,
       CASE WHEN e.sku IS NOT NULL THEN 'Y' ELSE 'N' END AS promo_exc
FROM skus s LEFT JOIN counts c ON s.sku = c.sku LEFT JOIN excluded e ON s.sku = e.sku
"""

FIRST_PROMO_DISCOUNT_SQL = """
SELECT sku, row_seq AS first_row_seq, max_disc_b2b
FROM (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY row_seq) AS k
      FROM promos WHERE sku IS NOT NULL)
WHERE k = 1
"""

_BASE_CE = (f"CASE WHEN base < 600 THEN {_round0('base * 1.01 + 7.5')} "
            f"ELSE {_round0('base + 17')} END")

CHANNEL_PRICES_FROM_MARGIN_SQL = f"""
WITH b AS (
  SELECT sku, pb_im, pb_row1, {_sdiv('eur_cost_price', '1 - 0.40')} AS base
  FROM products p
  WHERE NOT EXISTS (SELECT 1 FROM promos r WHERE r.sku = p.sku)),
c AS (
  SELECT sku, pb_im, pb_row1, {_round0('base')} AS im, {_BASE_CE} AS new_pb_CE,
         {_round0('base')} AS new_pb_XSLN1
  FROM b)
SELECT sku, pb_im, pb_row1,
       CASE WHEN im < pb_row1 / 1.22 THEN im ELSE pb_row1 / 1.22 END AS new_pb_IM,
       new_pb_CE, new_pb_XSLN1,
       {_nan_null(_fdiv('CASE WHEN im < pb_row1 / 1.22 THEN im ELSE pb_row1 / 1.22 END', 'pb_im') + ' - 1')}
         AS im_change
FROM c
"""

PROMO_PRICES_BEFORE_DROP_SQL = f"""
WITH rows AS (
  SELECT 'products' AS source, sku, pb_row1 FROM ({PRODUCTS_INTAKE})
  UNION ALL SELECT 'carryovers', sku, pb_row1 FROM ({CARRYOVERS_INTAKE})),
first AS ({FIRST_PROMO_DISCOUNT_SQL}),
b AS (
  SELECT r.source, r.sku, f.max_disc_b2b, r.pb_row1 / 1.22 * (1 - f.max_disc_b2b) AS base
  FROM rows r JOIN promos p ON p.sku = r.sku JOIN first f ON f.sku = r.sku)
SELECT source, sku, max_disc_b2b, {_round0('base')} AS new_pb_IM, {_BASE_CE} AS new_pb_CE,
       {_round0('base')} AS new_pb_XSLN1
FROM b
"""


def _override(x: str, add: str) -> str:
    keep = f"(1 - {_sdiv(x, 'pb_row1')} < 0.2 OR season_group <> '4. Restricted Categories')"
    return f"CASE WHEN {keep} THEN {x} ELSE {_round0('pb_row1 * 0.2' + add)} END"


RESTRICTED_PRICE_OVERRIDE_SQL = f"""
SELECT sku, season_group, {_override('pb_im', '')} AS im, {_override('pb_ce', ' + 15')} AS ce,
       {_override('pb_xsln1', '')} AS xsln1
FROM products
"""

STOCK_METRICS_SQL = f"""
WITH m AS (SELECT *, available_qty * eur_cost_price AS soh, coalesce(net_whs_value, 0) AS n
           FROM ({CATALOGUE_ROWS}))
SELECT source, sku, soh AS stock_on_hand,
       {_nan_null(_fdiv('n', 'soh - n') + ' * -1')} AS actual_st,
       {_nan_null('1 - ' + _fdiv('eur_cost_price', 'pb_im'))} AS actual_gm_im,
       'normal' AS ff_brand_cluster
FROM m
"""


def _month_case(months: dict[str, int]) -> str:
    by_month: dict[int, list[str]] = {}
    for subcat, month in months.items():
        by_month.setdefault(month, []).append(subcat)
    arms = " ".join(f"WHEN lower(subcat) IN ({', '.join(repr(s) for s in subs)}) THEN {m}"
                    for m, subs in sorted(by_month.items()))
    return f"CASE {arms} END"


SEASONAL_START_DATES_SQL = f"""
WITH d AS (
  SELECT sku, season, subcat, {_date10('publishing_date')} AS publishing_day,
         CASE WHEN season = 'SS26' THEN make_date(2026, {_month_case(SPRING_SUMMER_MONTHS)}, 1)
              ELSE make_date(2025, {_month_case(AUTUMN_WINTER_MONTHS)}, 1) END AS season_start
  FROM products WHERE season IN ('SS26', 'AW25') AND publishing_date IS NOT NULL)
SELECT sku, season, subcat, publishing_day,
       CASE WHEN season_start IS NULL THEN publishing_day
            ELSE greatest(publishing_day, season_start) END AS adjusted_date
FROM d
"""

STOCK_COVERAGE_SQL = f"""
WITH c AS (
  SELECT sku, available_qty AS q, received_lm, sold_lm,
         available_qty - received_lm - returned_lm + sold_lm AS stock_qty_lm,
         date_diff('day', ops_day, {CALC}) AS d
  FROM ({CARRYOVERS_INTAKE})),
a AS (SELECT *, {_fdiv('stock_qty_lm * 30 + received_lm * d', 'stock_qty_lm + received_lm')} AS availability
      FROM c),
v AS (SELECT *, {_fdiv('sold_lm', 'availability')} AS sales_velocity FROM a)
SELECT sku, stock_qty_lm, availability, sales_velocity,
       {_fdiv(_fdiv('q', 'sales_velocity'), '7')} AS coverage
FROM v
"""

PROTECTED_TAGGING_SQL = """
SELECT p.sku, s.brand_subcat, s.protected,
       CASE WHEN s.protected THEN 0.30::DOUBLE ELSE 0.25::DOUBLE END AS ideal_tm
FROM products p LEFT JOIN protected_subcategories s
  ON (lower(p.brand) || lower(p.subcat_merch)) IS NOT DISTINCT FROM s.brand_subcat
"""

ARCHIVE_RATCHET_SQL = f"""
WITH prev AS (
  SELECT sku, pb_im_arc FROM price_archive
  WHERE calc_date = (SELECT max(calc_date) FROM price_archive WHERE calc_date < {CALC})),
j AS (
  SELECT c.sku, c.pb_im, coalesce(a.pb_im_arc, 100000.0) AS used
  FROM carryovers c LEFT JOIN prev a ON a.sku = c.sku)
SELECT sku, pb_im, used AS pb_im_arc_used, CASE WHEN pb_im > used THEN used ELSE pb_im END AS pb_im_new
FROM j
"""

_TEXT_COLUMNS = ["sku", "product_name", "brand", "season", "season_group", "subcat", "subcat_merch",
                 "publishing_date", "private_high", "private_medium", "public_high", "public_medium",
                 "online_com", "online_im"]

TEXT_WIDTH_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, greatest(coalesce(max(length({c})), 0), {len(c)})::INTEGER AS width "
    f"FROM products" for c in _TEXT_COLUMNS)

PRICE_BOOK_DEDUPE_SQL = f"""
SELECT book, sku, max(amount) AS amount
FROM price_books WHERE book IN ({BOOKS}) AND sku IS NOT NULL
GROUP BY book, sku
"""

PRICE_BOOK_SNAPSHOT_SQL = f"""
SELECT sku, {", ".join(f"max(CASE WHEN book = '{book}' THEN amount END) AS {name}"
                      for book, name in PRICE_BOOK_COLUMNS)}
FROM price_books WHERE book IN ({BOOKS}) AND sku IS NOT NULL
GROUP BY sku
"""

PRICE_BOOK_COVERAGE_SQL = f"""
WITH skus AS (SELECT sku FROM products WHERE sku IS NOT NULL
              UNION SELECT sku FROM carryovers WHERE sku IS NOT NULL),
books(book) AS (VALUES {", ".join(f"('{b}')" for b, _ in PRICE_BOOK_COLUMNS)}),
priced AS (SELECT d.book, count(*) AS n FROM ({PRICE_BOOK_DEDUPE_SQL}) d
           WHERE d.amount IS NOT NULL AND d.sku IN (SELECT sku FROM skus) GROUP BY d.book)
SELECT b.book, (SELECT count(*) FROM skus)::BIGINT AS catalogue_skus,
       coalesce(p.n, 0)::BIGINT AS priced_skus,
       ((SELECT count(*) FROM skus) - coalesce(p.n, 0))::BIGINT AS missing_skus
FROM books b LEFT JOIN priced p ON p.book = b.book
"""


def _validation(table: str) -> str:
    day = _date10("publishing_date")
    return f"""
SELECT '{table}' AS table_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE sku IS NULL)::BIGINT AS null_sku,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {table} WHERE sku IS NOT NULL
                                         GROUP BY sku HAVING count(*) > 1))::BIGINT AS repeated_sku_rows,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})))::BIGINT AS exact_repeat_rows,
       count(*) FILTER (WHERE publishing_date IS NULL)::BIGINT AS null_date,
       count(*) FILTER (WHERE publishing_date IS NOT NULL AND {day} IS NULL)::BIGINT AS bad_date,
       count(*) FILTER (WHERE {day} > {CALC})::BIGINT AS future_date,
       count(*) FILTER (WHERE date_diff('day', {day}, {CALC}) BETWEEN 0 AND 14)::BIGINT AS too_new
FROM {table}
"""


CATALOGUE_VALIDATION_SQL = _validation("products") + " UNION ALL " + _validation("carryovers")


def _duplicates(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, sku, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows,
       count(*) > 1 AS conflicting
FROM (SELECT *, count(*) AS n FROM {table} WHERE sku IN
        (SELECT sku FROM {table} WHERE sku IS NOT NULL GROUP BY sku HAVING count(*) > 1)
      GROUP BY ALL)
GROUP BY sku
"""


DUPLICATE_SKU_REPORT_SQL = _duplicates("products") + " UNION ALL " + _duplicates("carryovers")

ARCHIVE_PRICE_CHANGES_SQL = f"""
WITH runs AS (SELECT DISTINCT calc_date FROM price_archive WHERE calc_date IS NOT NULL),
pairs AS (SELECT calc_date, lag(calc_date) OVER (ORDER BY calc_date) AS prev_calc_date FROM runs)
SELECT c.sku, c.calc_date, pr.prev_calc_date, p.pb_im_arc AS prev_pb_im, c.pb_im_arc AS pb_im,
       {_sdiv('c.pb_im_arc', 'p.pb_im_arc')} - 1 AS im_change
FROM price_archive c JOIN pairs pr ON pr.calc_date = c.calc_date AND pr.prev_calc_date IS NOT NULL
JOIN price_archive p ON p.calc_date = pr.prev_calc_date AND p.sku = c.sku
"""

VARIABLE_COST_LOOKUP_SQL = f"""
WITH markets(market, price_column) AS (VALUES {", ".join(f"('{m.name}', '{m.cost_key}')" for m in MARKETS)}),
firsts AS (SELECT price_column, total FROM (
  SELECT *, row_number() OVER (PARTITION BY price_column ORDER BY row_seq) AS k FROM variable_costs)
  WHERE k = 1)
SELECT m.market, m.price_column, f.total FROM markets m LEFT JOIN firsts f USING (price_column)
"""

SEASON_TIER_ROWS = f"""
SELECT *, CASE WHEN season = 'SS26' OR last_season = 'SS26' THEN '1'
               WHEN season = 'AW25' OR last_season = 'AW25' THEN '2'
               WHEN season = 'SS25' OR last_season = 'SS25' THEN '3' ELSE '4' END AS exc_tier_season
FROM ({CATALOGUE_ROWS})
"""

SEASON_TIER_SQL = f"SELECT source, sku, season, last_season, exc_tier_season FROM ({SEASON_TIER_ROWS})"


def _exclusion_join(alias: str, tier: int) -> str:
    return (f"LEFT JOIN (SELECT CAST(season_rank AS VARCHAR) || brand AS k FROM brand_exclusions "
            f"WHERE tier = {tier} AND season_rank IS NOT NULL) {alias} "
            f"ON {alias}.k = t.exc_tier_season || lower(t.brand)")


BRAND_EXCLUSION_FLAGS_SQL = f"""
SELECT t.source, t.sku, t.exc_tier_season,
       CASE WHEN e0.k IS NULL THEN 'n' ELSE 'y' END AS im_exc,
       CASE WHEN e3.k IS NULL THEN 'n' ELSE 'y' END AS ce_exc,
       CASE WHEN e2.k IS NULL THEN 'n' ELSE 'y' END AS xs_exc
FROM ({SEASON_TIER_ROWS}) t {_exclusion_join('e0', 0)} {_exclusion_join('e3', 3)} {_exclusion_join('e2', 2)}
"""

CALCULATION_GROUP_SQL = f"""
SELECT source, sku,
       CASE WHEN season_group = '1. Carry-Overs' THEN co_status
            WHEN season IN ('SS26', 'AW25', 'SS25') THEN season ELSE 'Old' END AS calculation_group
FROM ({CATALOGUE_ROWS})
"""

PROMO_SNAPSHOT_SQL = """
SELECT sku, max_disc_b2b, max_disc_private, chameleon_flag, row_seq FROM promos WHERE sku IS NOT NULL
"""

PROMO_EXCLUSION_SNAPSHOT_SQL = "SELECT sku, added_on FROM promo_exclusions WHERE sku IS NOT NULL"


def _reseller_market(m) -> str:
    c = f"(eur_cost_price * {m.fx})"
    ab, rt = m.reseller_column, m.retail_column
    v = f"(SELECT total FROM ({VARIABLE_COST_LOOKUP_SQL}) WHERE market = '{m.name}')"
    cap = f"((1 - {_sdiv(c, ab)}) - 0.10)"
    t = _sdiv(c, f"1 - (0.35 - {v})")
    s = _sdiv(c, f"1 - {cap}")
    least = (f"CASE WHEN {rt} IS NULL OR ({t}) IS NULL OR ({s}) IS NULL THEN NULL "
             f"ELSE least({rt} * 0.85, greatest({t}, {s})) END")
    return f"{_round0(f'CASE WHEN {ab} > 0 THEN {least} ELSE {t} END')} AS {ab}_new"


RESELLER_PRICES_FROM_MARGIN_SQL = f"""
WITH r AS (
  SELECT c.sku, c.eur_cost_price, w.* EXCLUDE (sku)
  FROM ({CATALOGUE_ROWS}) c LEFT JOIN ({PRICE_BOOK_SNAPSHOT_SQL}) w ON w.sku = c.sku),
n AS (SELECT *, {", ".join(_reseller_market(m) for m in MARKETS)} FROM r)
SELECT sku, {", ".join(f"{m.reseller_column}_new" for m in MARKETS)}, hk_ab_new AS lnbx_new,
       {", ".join(f"{_round2('1 - ' + _sdiv(m.reseller_column + '_new', m.reseller_column))} AS {m.reseller_column}_diff" for m in MARKETS)},
       {", ".join(f"{_round2('1 - ' + _sdiv(m.reseller_column + '_new', m.retail_column))} AS {m.reseller_column}_disc" for m in MARKETS)}
FROM n
"""


def _round3_even(x: str) -> str:
    return f"(round_even(({x}) * 1000.0, 0) / 1000.0)"


def _goal_case(attr_new: tuple, attr_current: tuple) -> str:
    """Per segment and group: (seasonal, seasonal no markdown, other)."""
    def arm(values):
        seasonal, no_md, other = values
        return (f"CASE WHEN season_group = '3. Seasonal' THEN {seasonal} "
                f"WHEN season_group = '2. Seasonal no MD' THEN {no_md} ELSE {other} END")
    return (f"CASE WHEN segment = 'new' THEN ({arm(attr_new)})::DOUBLE "
            f"WHEN segment = 'current' THEN ({arm(attr_current)})::DOUBLE END")


def _ladder_case(column: int) -> str:
    """Ladder rungs (group, test, target margin, step) of the last and older seasons."""
    rungs = {
        "last": [("3. Seasonal", "< 0.30", "-0.15", "-0.15"), ("3. Seasonal", "< 0.60", "-0.13", "-0.10"),
                 ("3. Seasonal", "< 0.95", "-0.10", "-0.10"), ("3. Seasonal", "<= 1", "actual_gm_im", "0"),
                 ("2. Seasonal no MD", "< 0.25", "-0.07", "-0.10"), ("2. Seasonal no MD", "< 0.40", "-0.05", "-0.10"),
                 ("2. Seasonal no MD", "< 0.85", "-0.02", "-0.10"), ("2. Seasonal no MD", "<= 1", "actual_gm_im", "0")],
        "old": [("3. Seasonal", "< 0.30", "-0.35", "-0.15"), ("3. Seasonal", "< 0.60", "-0.30", "-0.15"),
                ("3. Seasonal", "< 0.95", "-0.25", "-0.10"), ("3. Seasonal", "<= 1", "actual_gm_im", "0"),
                ("2. Seasonal no MD", "< 0.25", "-0.25", "-0.15"), ("2. Seasonal no MD", "< 0.40", "-0.20", "-0.10"),
                ("2. Seasonal no MD", "< 0.85", "-0.15", "-0.10"), ("2. Seasonal no MD", "<= 1", "actual_gm_im", "0")],
    }
    arms = []
    for seg, table in rungs.items():
        for group, test, tm, step in table:
            value = tm if column == 0 else step
            arms.append(f"WHEN segment = '{seg}' AND season_group = '{group}' AND actual_st {test} THEN {value}")
        arms.append(f"WHEN segment = '{seg}' THEN 0")
    return f"(CASE {' '.join(arms)} END)::DOUBLE"


SEASONAL_POLICY = f"""
WITH m AS (
  SELECT i.*, s.brand_subcat, s.protected,
         i.available_qty * i.eur_cost_price AS stock_on_hand,
         {_nan_null(_fdiv('coalesce(i.net_whs_value, 0)', 'i.available_qty * i.eur_cost_price - coalesce(i.net_whs_value, 0)') + ' * -1')} AS actual_st,
         {_nan_null('1 - ' + _fdiv('i.eur_cost_price', 'i.pb_im'))} AS actual_gm_im
  FROM ({PRODUCTS_INTAKE}) i LEFT JOIN protected_subcategories s
    ON (lower(i.brand) || lower(i.subcat_merch)) IS NOT DISTINCT FROM s.brand_subcat),
g AS (
  SELECT *,
    {_goal_case(("0.60", "0.55", "NULL"), ("0.85", "0.75", "NULL"))} AS eos_st_goal,
    {_goal_case(("0.0", "0.10", "0.10"), ("-0.05", "0.05", "0.05"))} AS eos_tm,
    coalesce({_goal_case(("0.05", "0.05", "0.05"), ("0.10", "0.10", "0.10"))}, {_ladder_case(1)}) AS max_reduction,
    {_ladder_case(0)} AS calculated_tm,
    CASE WHEN segment = 'new' THEN make_date(2026, {_month_case(SPRING_SUMMER_MONTHS)}, 1)
         WHEN segment = 'current' THEN make_date(2025, {_month_case(AUTUMN_WINTER_MONTHS)}, 1) END AS peak,
    CASE WHEN segment = 'new' THEN DATE '2026-05-01' WHEN segment = 'current' THEN DATE '2026-04-01' END AS season_end
  FROM m),
a AS (
  SELECT *, CASE WHEN segment IN ('new', 'current') THEN
              (CASE WHEN peak IS NULL THEN publishing_day ELSE greatest(publishing_day, peak) END) END AS adjusted_date
  FROM g),
w AS (
  SELECT *, date_diff('day', adjusted_date, season_end) / 7.0 AS possible_weeks,
         round_even(date_diff('day', adjusted_date, {CALC}) / 7.0, 0) AS online_weeks,
         {_nan_null('actual_gm_im - eos_tm')} AS tm_margin
  FROM a),
t AS (
  SELECT *, {_fdiv('eos_st_goal', 'possible_weeks')} AS goal_perc_st_weekly,
         {_fdiv('tm_margin', "date_diff('day', " + CALC + ", DATE '2026-04-01') / 7.0")} AS tm_margin_week
  FROM w),
b AS (
  SELECT *, {_nan_null('goal_perc_st_weekly * online_weeks')} AS target FROM t),
k AS (
  SELECT *, CASE WHEN actual_st > target THEN 0.0
                 ELSE {_fdiv(_nan_null('target - actual_st'), 'goal_perc_st_weekly')} END AS weeks_behind_st
  FROM b),
r AS (
  SELECT *, {_nan_null('weeks_behind_st * tm_margin_week')} AS raw_reduction FROM k),
q AS (
  SELECT *, CASE WHEN max_reduction < raw_reduction THEN max_reduction ELSE raw_reduction END AS tm_reduction
  FROM r),
p1 AS (
  SELECT *, {_round3_even(_nan_null('actual_gm_im - tm_reduction'))} AS r0,
         CASE WHEN calculated_tm > {_nan_null('actual_gm_im + max_reduction')} THEN calculated_tm
              ELSE {_nan_null('actual_gm_im + max_reduction')} END AS l0
  FROM q),
p2 AS (
  SELECT *, CASE WHEN actual_gm_im >= r0 THEN r0 ELSE actual_gm_im END AS r1,
         CASE WHEN (segment = 'old' AND (l0 < actual_gm_im OR actual_gm_im < calculated_tm))
                OR (segment = 'last' AND l0 < actual_gm_im) THEN l0 ELSE actual_gm_im END AS l1
  FROM p1)
SELECT *, CASE WHEN segment IN ('new', 'current') THEN (CASE WHEN r1 >= eos_tm THEN r1 ELSE eos_tm END)
               ELSE (CASE WHEN pb_im > 0 THEN l1 ELSE calculated_tm END) END AS new_margin
FROM p2
"""

_COVER_RULES = [
    ("Existing CO", "available_qty > 2 AND coverage > 56", "0.05", "-0.10"),
    ("Existing CO", "available_qty > 2 AND coverage > 36", "0.15", "-0.10"),
    ("Existing CO", "coverage < 20", "actual_gm_im + 0.05", "0.05"),
    ("New CO", "available_qty > 2 AND coverage > 56", "0.05", "-0.10"),
    ("New CO", "available_qty > 2 AND coverage > 36", "0.15", "-0.10"),
    ("New CO", "coverage < 20", "actual_gm_im + 0.05", "0.05"),
    ("LS Existing CO", "available_qty > 2 AND coverage > 56", "0", "-0.10"),
    ("LS Existing CO", "available_qty > 2 AND coverage > 36", "0.05", "-0.10"),
    ("LS New CO", "coverage > 56", "-0.05", "-0.10"),
    ("LS New CO", "coverage > 36", "0", "-0.10"),
    ("Discontinued CO", "coverage > 56", "-0.20", "-0.15"),
    ("Discontinued CO", "coverage > 36", "-0.15", "-0.15"),
]


def _cover_case(column: int, default: str) -> str:
    arms = " ".join(f"WHEN co_status = '{status}' AND {test} THEN {rule[column]}"
                    for status, test, *rule in _COVER_RULES)
    return f"(CASE {arms} ELSE {default} END)::DOUBLE"


CARRYOVER_POLICY = f"""
WITH c AS (
  SELECT *, available_qty * eur_cost_price AS stock_on_hand,
         {_nan_null(_fdiv('coalesce(net_whs_value, 0)', 'available_qty * eur_cost_price - coalesce(net_whs_value, 0)') + ' * -1')} AS actual_st,
         {_nan_null('1 - ' + _fdiv('eur_cost_price', 'pb_im'))} AS actual_gm_im,
         available_qty - received_lm - returned_lm + sold_lm AS stock_qty_lm,
         date_diff('day', ops_day, {CALC}) AS d
  FROM ({CARRYOVERS_INTAKE})),
a AS (SELECT *, {_fdiv('stock_qty_lm * 30 + received_lm * d', 'stock_qty_lm + received_lm')} AS availability FROM c),
v AS (SELECT *, {_fdiv('sold_lm', 'availability')} AS sales_velocity FROM a),
cv AS (SELECT *, {_fdiv(_fdiv('available_qty', 'sales_velocity'), '7')} AS coverage FROM v),
rl AS (
  SELECT *, {_nan_null(_cover_case(0, 'actual_gm_im'))} AS calculated_tm, {_cover_case(1, '0')} AS max_reduction,
         coalesce(co_status = 'Existing CO' AND coverage < 20, false) AS exempt
  FROM cv),
s1 AS (
  SELECT *, CASE WHEN calculated_tm < {_nan_null('actual_gm_im + max_reduction')}
                 THEN {_nan_null('actual_gm_im + max_reduction')} ELSE calculated_tm END AS r0
  FROM rl),
s2 AS (SELECT *, CASE WHEN r0 > -0.25 THEN r0 ELSE -0.25 END AS r1 FROM s1)
SELECT *, 'carryover' AS segment,
       CASE WHEN exempt OR r1 <= actual_gm_im THEN r1 ELSE actual_gm_im END AS new_margin
FROM s2
"""


def _priced(policy: str) -> str:
    return f"""
SELECT *, CASE WHEN im_raw < pb_row1 / 1.22 THEN im_raw ELSE pb_row1 / 1.22 END AS new_pb_IM,
       {_nan_null(_fdiv('CASE WHEN im_raw < pb_row1 / 1.22 THEN im_raw ELSE pb_row1 / 1.22 END', 'pb_im') + ' - 1')} AS im_change
FROM (
  SELECT *, {_round0('base')} AS im_raw, {_BASE_CE} AS new_pb_CE, {_round0('base')} AS new_pb_XSLN1
  FROM (SELECT *, {_sdiv('eur_cost_price', '1 - new_margin')} AS base,
               {_nan_null('new_margin - actual_gm_im')} AS tm_diff
        FROM ({policy}) x
        WHERE NOT EXISTS (SELECT 1 FROM promos p WHERE p.sku = x.sku)
          AND (segment NOT IN ('last', 'old') OR new_margin IS NOT NULL)))
"""


SEASONAL_PRICED = _priced(SEASONAL_POLICY)
CARRYOVER_PRICED = _priced(CARRYOVER_POLICY)

CURRENT_SEASON_PRICES_SQL = f"""
SELECT sku, new_pb_IM, new_pb_CE, new_pb_XSLN1 FROM ({SEASONAL_PRICED}) WHERE segment = 'current'
"""

CONSOLIDATED = f"""
WITH u AS (
  SELECT sku, brand, season, NULL::VARCHAR AS last_season, season_group, NULL::VARCHAR AS co_status,
         pb_im, available_qty, stock_on_hand, new_pb_IM, new_pb_CE, new_pb_XSLN1
  FROM ({SEASONAL_PRICED})
  UNION ALL
  SELECT sku, brand, season, last_season, season_group, co_status, pb_im, available_qty,
         stock_on_hand, new_pb_IM, new_pb_CE, new_pb_XSLN1
  FROM ({CARRYOVER_PRICED})),
t AS (
  SELECT *, CASE WHEN season = 'SS26' OR last_season = 'SS26' THEN '1'
                 WHEN season = 'AW25' OR last_season = 'AW25' THEN '2'
                 WHEN season = 'SS25' OR last_season = 'SS25' THEN '3' ELSE '4' END AS exc_tier_season
  FROM u WHERE pb_im > 0),
f AS (
  SELECT t.*, CASE WHEN e0.k IS NULL THEN 'n' ELSE 'y' END AS im_exc,
         CASE WHEN e3.k IS NULL THEN 'n' ELSE 'y' END AS ce_exc,
         CASE WHEN e2.k IS NULL THEN 'n' ELSE 'y' END AS xs_exc
  FROM t {_exclusion_join('e0', 0)} {_exclusion_join('e3', 3)} {_exclusion_join('e2', 2)})
SELECT * REPLACE (CASE WHEN im_exc = 'n' THEN new_pb_IM ELSE 0.0 END AS new_pb_IM,
                  CASE WHEN ce_exc = 'n' THEN new_pb_CE ELSE 0.0 END AS new_pb_CE,
                  CASE WHEN xs_exc = 'n' THEN new_pb_XSLN1 ELSE 0.0 END AS new_pb_XSLN1),
       CASE WHEN season_group = '1. Carry-Overs' THEN co_status
            WHEN season IN ('SS26', 'AW25', 'SS25') THEN season ELSE 'Old' END AS calculation_group
FROM f
"""

EXCLUSION_IMPACT_SQL = f"""
SELECT exc_tier_season, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE im_exc = 'y')::BIGINT AS im_zeroed,
       count(*) FILTER (WHERE ce_exc = 'y')::BIGINT AS ce_zeroed,
       count(*) FILTER (WHERE xs_exc = 'y')::BIGINT AS xs_zeroed
FROM ({CONSOLIDATED}) GROUP BY exc_tier_season
"""

MARKDOWN_EXPOSURE_BY_BRAND_SQL = f"""
SELECT brand, calculation_group, rows, stock_value, value_now, value_new,
       {_sdiv('value_new', 'value_now')} - 1 AS value_change
FROM (SELECT brand, calculation_group, count(*)::BIGINT AS rows, sum(stock_on_hand) AS stock_value,
             sum(available_qty * pb_im) AS value_now, sum(available_qty * new_pb_IM) AS value_new
      FROM ({CONSOLIDATED}) GROUP BY brand, calculation_group)
"""

PRICE_ARCHIVE_WRITE_SQL = f"""
SELECT sku, new_pb_IM AS pb_im_arc, new_pb_CE AS pb_ce_arc, new_pb_XSLN1 AS pb_xsln1_arc,
       {CALC} AS calc_date
FROM ({CONSOLIDATED}) WHERE new_pb_IM IS DISTINCT FROM 0
"""

TOP_STOCK_VALUE_SQL = f"""
SELECT segment, rank::INTEGER AS rank, sku, stock_on_hand FROM (
  SELECT segment, sku, stock_on_hand,
         row_number() OVER (PARTITION BY segment ORDER BY stock_on_hand DESC NULLS LAST, sku ASC NULLS LAST) AS rank
  FROM (SELECT segment, sku, stock_on_hand FROM ({SEASONAL_PRICED})
        UNION ALL SELECT segment, sku, stock_on_hand FROM ({CARRYOVER_PRICED})))
WHERE rank <= 5
"""

RESELLER_ROWS = f"""
WITH u AS (
  SELECT sku, season, season_group, publishing_day, private_high, private_medium, public_high,
         eur_cost_price, new_margin, max_reduction
  FROM ({SEASONAL_POLICY}) WHERE segment IN ('new', 'current', 'old')
  UNION ALL
  SELECT sku, season, season_group, publishing_day, private_high, private_medium, public_high,
         eur_cost_price, new_margin, max_reduction
  FROM ({CARRYOVER_POLICY})),
e AS (
  SELECT * FROM u
  WHERE NOT ((private_high IS NOT NULL AND (contains(private_high, 'dded') OR coalesce(contains(private_medium, 'dded'), false)))
             OR coalesce(contains(public_high, 'dded'), false))
    AND NOT coalesce(date_diff('day', publishing_day, {CALC}) <= 14, false))
SELECT e.sku, e.season, e.season_group, e.eur_cost_price, e.new_margin, abs(e.max_reduction) AS max_reduction,
       e.new_margin - 0.05 AS target_cm
FROM e LEFT JOIN (SELECT sku, max_disc_b2b FROM promos WHERE sku IS NOT NULL) p ON p.sku = e.sku
WHERE NOT coalesce(p.max_disc_b2b > 0, false)
"""


def _reseller_price(m) -> str:
    c = f"(eur_cost_price * {m.fx})"
    ab, rt = m.reseller_column, m.retail_column
    v = f"(SELECT total FROM ({VARIABLE_COST_LOOKUP_SQL}) WHERE market = '{m.name}')"
    cap = f"((1 - {_sdiv(c, ab)}) - max_reduction)"
    t = _sdiv(c, f"1 - (target_cm - {v})")
    s = _sdiv(c, f"1 - {cap}")
    least = (f"CASE WHEN {rt} IS NULL OR ({t}) IS NULL OR ({s}) IS NULL THEN NULL "
             f"ELSE least({rt} * 0.85, greatest({t}, {s})) END")
    return f"{_round0(f'CASE WHEN {ab} > 0 THEN {least} ELSE {t} END')} AS {ab}_new"


RESELLER_SUMMARY_SQL = f"""
WITH r AS (SELECT x.*, w.* EXCLUDE (sku) FROM ({RESELLER_ROWS}) x LEFT JOIN ({PRICE_BOOK_SNAPSHOT_SQL}) w ON w.sku = x.sku),
n AS (SELECT *, {", ".join(_reseller_price(m) for m in MARKETS)} FROM r)
SELECT sku, season, season_group, eur_cost_price, new_margin, max_reduction, target_cm,
       {", ".join(f"{m.reseller_column}_new" for m in MARKETS)}, hk_ab_new AS lnbx_new,
       {", ".join(f"{_round2('1 - ' + _sdiv(m.reseller_column + '_new', m.reseller_column))} AS {m.reseller_column}_diff" for m in MARKETS)},
       {", ".join(f"{_round2('1 - ' + _sdiv(m.reseller_column + '_new', m.retail_column))} AS {m.reseller_column}_disc" for m in MARKETS)}
FROM n
"""

PRICED_SKU_COUNTS_SQL = f"""
WITH names(segment, pos) AS (VALUES ('new', 0), ('current', 1), ('last', 2), ('old', 3), ('carryover', 4), ('reseller', 5)),
c AS (
  SELECT segment, count(sku) AS n FROM ({SEASONAL_PRICED}) GROUP BY segment
  UNION ALL SELECT 'carryover', count(sku) FROM ({CARRYOVER_PRICED})
  UNION ALL SELECT 'reseller', count(sku) FROM ({RESELLER_ROWS}))
SELECT names.segment, coalesce(c.n, 0)::BIGINT AS priced_skus FROM names LEFT JOIN c USING (segment)
"""


_SUMMARY_COMMON_HEAD = "sku, brand, 'normal' AS ff_brand_cluster, season, season_group"
_SUMMARY_PRICES = ("online_com, online_im, pb_im, pb_ce, pb_xsln1, pb_row1, pb_gb, actual_gm_im, "
                   "available_qty, stock_on_hand, actual_st, eur_cost_price")
_SUMMARY_TAIL = ("new_margin, tm_diff, 'N' AS in_promo, "
                 "CASE WHEN EXISTS (SELECT 1 FROM promo_exclusions e WHERE e.sku = x.sku) THEN 'Y' ELSE 'N' END AS promo_exc, "
                 "new_pb_IM, new_pb_CE, new_pb_XSLN1, im_change")


def _summary(priced: str, segment: str, extra_before: str, extra_after: str) -> str:
    return (f"SELECT {_SUMMARY_COMMON_HEAD}, {extra_before}{_SUMMARY_PRICES}, {extra_after}{_SUMMARY_TAIL} "
            f"FROM ({priced}) x WHERE segment = '{segment}'")


_PACE_EXTRA = "online_weeks, target, eos_tm, goal_perc_st_weekly, weeks_behind_st, tm_reduction, "
_LADDER_EXTRA = "calculated_tm, max_reduction, "

NEW_SEASON_SUMMARY_SQL = _summary(SEASONAL_PRICED, "new", "protected, ", _PACE_EXTRA)
CURRENT_SEASON_SUMMARY_SQL = _summary(SEASONAL_PRICED, "current", "protected, ", _PACE_EXTRA)
LAST_SEASON_SUMMARY_SQL = _summary(SEASONAL_PRICED, "last", "private_high, ", _LADDER_EXTRA)
OLD_SEASON_SUMMARY_SQL = _summary(SEASONAL_PRICED, "old", "private_high, ", _LADDER_EXTRA)
CARRYOVER_SUMMARY_SQL = _summary(CARRYOVER_PRICED, "carryover", "last_season, co_status, private_high, ",
                                 "coverage, " + _LADDER_EXTRA)

CONSOLIDATED_PRICES_SQL = f"""
WITH u AS (
  SELECT sku, brand, season, NULL::VARCHAR AS last_season, season_group, NULL::VARCHAR AS co_status,
         CASE WHEN segment IN ('last', 'old') THEN private_high END AS private_high,
         pb_row1, pb_im, pb_ce, pb_xsln1, actual_gm_im, available_qty, eur_cost_price,
         stock_on_hand, actual_st, NULL::DOUBLE AS coverage,
         CASE WHEN segment IN ('last', 'old') THEN max_reduction END AS max_reduction,
         new_margin, tm_diff, new_pb_IM, new_pb_CE, new_pb_XSLN1, im_change,
         CASE WHEN segment IN ('new', 'current') THEN protected END AS protected, online_com, online_im
  FROM ({SEASONAL_PRICED})
  UNION ALL
  SELECT sku, brand, season, last_season, season_group, co_status, private_high, pb_row1, pb_im, pb_ce,
         pb_xsln1, actual_gm_im, available_qty, eur_cost_price, stock_on_hand, actual_st, coverage,
         max_reduction, new_margin, tm_diff, new_pb_IM, new_pb_CE, new_pb_XSLN1, im_change,
         NULL::BOOLEAN, online_com, online_im
  FROM ({CARRYOVER_PRICED})),
t AS (
  SELECT *, NULL::DOUBLE AS max_disc_b2b,
         CASE WHEN season = 'SS26' OR last_season = 'SS26' THEN '1'
              WHEN season = 'AW25' OR last_season = 'AW25' THEN '2'
              WHEN season = 'SS25' OR last_season = 'SS25' THEN '3' ELSE '4' END AS exc_tier_season
  FROM u WHERE pb_im > 0),
f AS (
  SELECT t.*, CASE WHEN e0.k IS NULL THEN 'n' ELSE 'y' END AS im_exc,
         CASE WHEN e3.k IS NULL THEN 'n' ELSE 'y' END AS ce_exc,
         CASE WHEN e2.k IS NULL THEN 'n' ELSE 'y' END AS xs_exc
  FROM t {_exclusion_join('e0', 0)} {_exclusion_join('e3', 3)} {_exclusion_join('e2', 2)})
SELECT * REPLACE (CASE WHEN im_exc = 'n' THEN new_pb_IM ELSE 0.0 END AS new_pb_IM,
                  CASE WHEN ce_exc = 'n' THEN new_pb_CE ELSE 0.0 END AS new_pb_CE,
                  CASE WHEN xs_exc = 'n' THEN new_pb_XSLN1 ELSE 0.0 END AS new_pb_XSLN1),
       CASE WHEN season_group = '1. Carry-Overs' THEN co_status
            WHEN season IN ('SS26', 'AW25', 'SS25') THEN season ELSE 'Old' END AS calculation_group
FROM f
"""

LOWEST_PRIOR_PRICE_SQL = f"""
WITH n AS (SELECT sku, min(new_pb_IM) FILTER (new_pb_IM > 0) AS new_pb_IM FROM ({CONSOLIDATED}) WHERE sku IS NOT NULL GROUP BY sku),
a AS (SELECT sku, calc_date, pb_im_arc FROM price_archive
      WHERE pb_im_arc > 0 AND calc_date BETWEEN DATE '2026-01-04' AND DATE '2026-02-02'),
l AS (SELECT sku, min(pb_im_arc) AS prior_low FROM a GROUP BY sku)
SELECT n.sku, n.new_pb_IM, l.prior_low,
       (SELECT max(calc_date) FROM a WHERE a.sku = l.sku AND a.pb_im_arc = l.prior_low) AS prior_low_date,
       n.new_pb_IM < l.prior_low AS is_reduction
FROM n LEFT JOIN l ON l.sku = n.sku
"""

WEEKLY_PRICE_ALERTS_SQL = f"""
WITH u AS (
  SELECT segment, sku, brand, season, NULL::VARCHAR AS last_season, pb_im, eur_cost_price, abs(max_reduction) AS max_step,
         available_qty, new_pb_IM FROM ({SEASONAL_PRICED})
  UNION ALL
  SELECT segment, sku, brand, season, last_season, pb_im, eur_cost_price, abs(max_reduction), available_qty, new_pb_IM
  FROM ({CARRYOVER_PRICED})),
t AS (
  SELECT *, CASE WHEN 'SS26' IN (season, last_season) THEN '1' WHEN 'AW25' IN (season, last_season) THEN '2'
                 WHEN 'SS25' IN (season, last_season) THEN '3' ELSE '4' END AS exc_tier_season
  FROM u WHERE pb_im > 0),
n AS (
  SELECT *, sum(available_qty) OVER (PARTITION BY sku) AS stock,
         new_pb_IM > 0 AND eur_cost_price IS NOT NULL AND max_step IS NOT NULL AS usable,
         row_number() OVER (PARTITION BY sku, coalesce(usable, false) ORDER BY new_pb_IM, segment, eur_cost_price, max_step) AS place
  FROM (SELECT t.* FROM t {_exclusion_join('e0', 0)} WHERE e0.k IS NULL)),
b AS (
  SELECT sku, min(pb_im_arc) AS pb_im_arc FROM price_archive
  WHERE pb_im_arc > 0 AND calc_date = (SELECT max(calc_date) FROM price_archive WHERE calc_date < {CALC}) GROUP BY sku)
SELECT sku, segment, pb_im_arc, new_pb_IM, eur_cost_price / pb_im_arc - eur_cost_price / new_pb_IM AS margin_change, max_step,
       ((new_pb_IM - pb_im_arc) * coalesce(stock, 0))::DOUBLE AS stock_effect
FROM n JOIN b USING (sku)
WHERE usable AND place = 1 AND abs(margin_change) > max_step AND abs(new_pb_IM - pb_im_arc) > 1
"""

PRICE_HISTORY_PERIODS_SQL = """
WITH d AS (SELECT calc_date, row_number() OVER (ORDER BY calc_date) AS run FROM (SELECT DISTINCT calc_date FROM price_archive)),
p AS (SELECT sku, run, calc_date, max(pb_im_arc) AS im, max(pb_ce_arc) AS ce, max(pb_xsln1_arc) AS xs
      FROM price_archive JOIN d USING (calc_date) WHERE sku IS NOT NULL GROUP BY ALL),
i AS (SELECT *, run - row_number() OVER (PARTITION BY sku, im, ce, xs ORDER BY run) AS island FROM p)
SELECT sku, min(calc_date) AS valid_from, (SELECT calc_date FROM d WHERE d.run = max(i.run) + 1) AS valid_to,
       count(*)::BIGINT AS runs, im AS pb_im_arc, ce AS pb_ce_arc, xs AS pb_xsln1_arc
FROM i GROUP BY sku, im, ce, xs, island
"""

MARKDOWN_HISTORY_SQL = f"""
WITH m AS (SELECT sku, calc_date, pb_im_arc, (
             SELECT max(amount) FROM price_books b
             WHERE b.book = '09ROW1' AND b.sku = a.sku AND b.updated_at::DATE <= a.calc_date) AS list_price
           FROM price_archive a WHERE sku IS NOT NULL AND pb_im_arc > 0)
SELECT *, 1 - {_sdiv('pb_im_arc', '(list_price / 1.22::DOUBLE)')} AS markdown FROM m
"""

_NEW_AMOUNTS = " UNION ALL ".join(f"SELECT '{book}' AS book, sku, {column}_new AS amount FROM s"
                                  for book, column in PRICE_BOOK_COLUMNS if column.endswith("_ab"))
PRICE_BOOK_UPDATE_SQL = f"""
WITH s AS MATERIALIZED ({RESELLER_SUMMARY_SQL}),
n AS (SELECT book, sku, max(amount) AS amount FROM ({_NEW_AMOUNTS})
      WHERE sku IS NOT NULL AND amount IS NOT NULL GROUP BY book, sku)
SELECT n.book, n.sku, n.amount, o.amount AS previous_amount, n.amount IS DISTINCT FROM o.amount AS changed
FROM n LEFT JOIN ({PRICE_BOOK_DEDUPE_SQL}) o ON o.book = n.book AND o.sku = n.sku
"""

# Rows repeated by the protected-group lookup count once here.
_UNTAGGED_POLICY = SEASONAL_POLICY.replace(
    "protected_subcategories s", "(SELECT NULL::VARCHAR AS brand_subcat, NULL::BOOLEAN AS protected WHERE false) s")
SELL_THROUGH_VS_GOAL_SQL = f"""
WITH r AS (SELECT season, lower(subcat) AS subcat, stock_on_hand, coalesce(net_whs_value, 0) AS moved,
                  coalesce(actual_st < target AND adjusted_date <= {CALC}, false) AS behind
           FROM ({_UNTAGGED_POLICY}) WHERE segment IN ('new', 'current')),
s AS (SELECT season, subcat, count(*)::BIGINT AS rows, count_if(behind)::BIGINT AS rows_behind,
             coalesce(sum(stock_on_hand), 0)::DOUBLE AS stock_value,
             coalesce(sum(stock_on_hand) FILTER (behind), 0)::DOUBLE AS stock_behind,
             coalesce(sum(moved) FILTER (stock_on_hand IS NOT NULL), 0)::DOUBLE AS n
      FROM r GROUP BY season, subcat)
SELECT season, subcat, rows, rows_behind, stock_value, stock_behind, {_sdiv('-n', '(stock_value - n)')} AS sell_through FROM s
"""

_EUR = [(m.name, f"CASE WHEN {m.reseller_column}_new > 0 THEN {_round2(f'{m.reseller_column}_new / {m.fx}::DOUBLE')} END") for m in MARKETS]


def _market_of(price: str) -> str:
    return "CASE " + " ".join(f"WHEN e_{name} = {price} THEN '{name}'" for name, _ in _EUR) + " END"


_EUR_COLUMNS = ", ".join(f"e_{name}" for name, _ in _EUR)
RESELLER_MARKET_GAPS_SQL = f"""
WITH e AS (SELECT sku, {", ".join(f"{eur} AS e_{name}" for name, eur in _EUR)} FROM ({RESELLER_SUMMARY_SQL})),
g AS (SELECT *, least({_EUR_COLUMNS}) AS low_eur, greatest({_EUR_COLUMNS}) AS high_eur FROM e)
SELECT sku, {_market_of('low_eur')} AS low_market, low_eur, {_market_of('high_eur')} AS high_market, high_eur,
       {_sdiv('high_eur', 'low_eur')} - 1 AS gap FROM g
"""

# Prices of all rows, whatever the run drops, from the policies over unfiltered exports.
_ALL_DATED = f"(SELECT *, {_date10('publishing_date')} AS publishing_day FROM products)"
_ALL_SEASONAL = _UNTAGGED_POLICY.replace(f"({PRODUCTS_INTAKE})", f"""(
SELECT *, CASE WHEN season = 'SS26' THEN 'new' WHEN season = 'AW25' THEN 'current'
               WHEN season = 'SS25' THEN 'last' WHEN season = 'CO' THEN NULL ELSE 'old' END AS segment FROM {_ALL_DATED})""")
_ALL_CARRYOVERS = CARRYOVER_POLICY.replace(f"({CARRYOVERS_INTAKE})", f"""(
SELECT * REPLACE (coalesce(received_lm, 0) AS received_lm, coalesce(returned_lm, 0) AS returned_lm, coalesce(sold_lm, 0) AS sold_lm),
       {_date10('publishing_date')} AS publishing_day, {_date10('avg_ops_date')} AS ops_day FROM carryovers)""")
_NEW_IM = f"""CASE WHEN {_round0(_sdiv('eur_cost_price', '(1 - new_margin)'))} < pb_row1 / 1.22::DOUBLE
                   THEN {_round0(_sdiv('eur_cost_price', '(1 - new_margin)'))} ELSE pb_row1 / 1.22::DOUBLE END"""


def _outcome(source: str, policy: str, last_season: str, segment: str) -> str:
    seasonal = str(source == "products")
    return f"""
SELECT '{source}' AS source, sku, CASE
    WHEN {seasonal} AND season = 'AW26' THEN 'future_season' WHEN season_group = '4. Restricted' THEN 'restricted'
    WHEN brand = 'Torvane Outlet' THEN 'blocked_brand' WHEN publishing_day IS NULL THEN 'no_date'
    WHEN date_diff('day', publishing_day, {CALC}) <= 14 THEN 'too_new' WHEN {seasonal} AND season = 'CO' THEN 'carryover_season'
    WHEN {segment} IN ('last', 'old') AND new_margin IS NULL THEN 'no_margin'
    WHEN sku IN (SELECT sku FROM promos WHERE sku IS NOT NULL) THEN 'promoted'
    WHEN coalesce(pb_im, 0) <= 0 THEN 'no_current_price'
    WHEN EXISTS (SELECT 1 FROM brand_exclusions e WHERE e.tier = 0 AND e.brand = lower(x.brand) AND e.season_rank = CASE
        WHEN season = 'SS26' OR {last_season} = 'SS26' THEN 1 WHEN season = 'AW25' OR {last_season} = 'AW25' THEN 2
        WHEN season = 'SS25' OR {last_season} = 'SS25' THEN 3 ELSE 4 END) THEN 'excluded'
    WHEN coalesce({_NEW_IM}, 0) = 0 THEN 'no_price' ELSE 'priced' END AS outcome, {_NEW_IM} AS price
FROM ({policy}) x"""


PRICING_OUTCOMES_SQL = f"""
SELECT source, sku, outcome, CASE WHEN outcome = 'priced' THEN price END AS new_pb_IM FROM (
{_outcome('products', _ALL_SEASONAL, 'NULL', 'segment')} UNION ALL {_outcome('carryovers', _ALL_CARRYOVERS, 'last_season', "'carryover'")})
"""


def _leaks(channel: str, tier: int, flag: str) -> str:
    spelling = "lower(trim({}, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))"
    return f"""SELECT sku, brand, exc_tier_season, '{channel}' AS channel, new_pb_{channel} AS price FROM c
WHERE {flag} = 'n' AND EXISTS (SELECT 1 FROM brand_exclusions e WHERE e.tier = {tier} AND e.season_rank::VARCHAR = c.exc_tier_season
                               AND {spelling.format('e.brand')} = {spelling.format('c.brand')})"""


LEAKED_EXCLUSIONS_SQL = f"""
WITH c AS MATERIALIZED ({CONSOLIDATED_PRICES_SQL})
{_leaks('IM', 0, 'im_exc')} UNION ALL {_leaks('CE', 3, 'ce_exc')} UNION ALL {_leaks('XSLN1', 2, 'xs_exc')}
"""

_OWN_END = SEASONAL_PRICED.replace(", DATE '2026-04-01') / 7.0", ", DATE '2026-05-01') / 7.0")
_UPLIFTED = CARRYOVER_PRICED.replace("co_status = 'Existing CO' AND coverage < 20, false) AS exempt",
                                     "co_status IN ('Existing CO', 'New CO') AND coverage < 20, false) AS exempt")


def _alternative(rule: str, written: str, alternative: str, segment: str) -> str:
    """Equal rows change alike, so the rows that are left of one side count those that change."""
    columns = "sku, brand, co_status, season_group, available_qty, net_whs_value, pb_im, pb_row1, actual_gm_im, new_pb_IM"
    if segment == "new":
        columns = columns.replace("co_status", "subcat, publishing_day")
    return f"""SELECT '{rule}' AS rule, (SELECT count(*) FROM ({written}) WHERE segment = '{segment}')::BIGINT AS rows,
(SELECT count(*) FROM (SELECT {columns} FROM ({written}) WHERE segment = '{segment}'
                       EXCEPT ALL SELECT {columns} FROM ({alternative}) WHERE segment = '{segment}'))::BIGINT AS rows_changed,
(SELECT coalesce(sum(available_qty * new_pb_IM), 0) FROM ({written}) WHERE segment = '{segment}')::DOUBLE AS value_written,
(SELECT coalesce(sum(available_qty * new_pb_IM), 0) FROM ({alternative}) WHERE segment = '{segment}')::DOUBLE AS value_alternative"""


RULE_ALTERNATIVES_SQL = (_alternative("burn_end", SEASONAL_PRICED, _OWN_END, "new") + " UNION ALL "
                         + _alternative("new_co_uplift", CARRYOVER_PRICED, _UPLIFTED, "carryover"))

REFERENCE_SQL: dict[str, str] = {
    "catalogue_intake": CATALOGUE_INTAKE_SQL,
    "carryover_intake": CARRYOVER_INTAKE_SQL,
    "promo_flags": PROMO_FLAGS_SQL,
    "first_promo_discount": FIRST_PROMO_DISCOUNT_SQL,
    "channel_prices_from_margin": CHANNEL_PRICES_FROM_MARGIN_SQL,
    "promo_prices_before_drop": PROMO_PRICES_BEFORE_DROP_SQL,
    "restricted_price_override": RESTRICTED_PRICE_OVERRIDE_SQL,
    "stock_metrics": STOCK_METRICS_SQL,
    "seasonal_start_dates": SEASONAL_START_DATES_SQL,
    "stock_coverage": STOCK_COVERAGE_SQL,
    "protected_tagging": PROTECTED_TAGGING_SQL,
    "archive_ratchet": ARCHIVE_RATCHET_SQL,
    "price_book_dedupe": PRICE_BOOK_DEDUPE_SQL,
    "price_book_snapshot": PRICE_BOOK_SNAPSHOT_SQL,
    "price_book_stream_dedupe": PRICE_BOOK_DEDUPE_SQL,
    "price_book_stream_wide": PRICE_BOOK_SNAPSHOT_SQL,
    "promo_stream_first_discount": FIRST_PROMO_DISCOUNT_SQL,
    "catalogue_stream_intake": CATALOGUE_INTAKE_SQL,
    "price_book_coverage": PRICE_BOOK_COVERAGE_SQL,
    "catalogue_validation": CATALOGUE_VALIDATION_SQL,
    "duplicate_sku_report": DUPLICATE_SKU_REPORT_SQL,
    "variable_cost_lookup": VARIABLE_COST_LOOKUP_SQL,
    "season_tier": SEASON_TIER_SQL,
    "brand_exclusion_flags": BRAND_EXCLUSION_FLAGS_SQL,
    "calculation_group": CALCULATION_GROUP_SQL,
    "promo_snapshot": PROMO_SNAPSHOT_SQL,
    "promo_exclusion_snapshot": PROMO_EXCLUSION_SNAPSHOT_SQL,
    "reseller_prices_from_margin": RESELLER_PRICES_FROM_MARGIN_SQL,
    "current_season_prices": CURRENT_SEASON_PRICES_SQL,
    "price_archive_write": PRICE_ARCHIVE_WRITE_SQL,
    "reseller_summary": RESELLER_SUMMARY_SQL,
    "new_season_summary": NEW_SEASON_SUMMARY_SQL,
    "current_season_summary": CURRENT_SEASON_SUMMARY_SQL,
    "last_season_summary": LAST_SEASON_SUMMARY_SQL,
    "old_season_summary": OLD_SEASON_SUMMARY_SQL,
    "carryover_summary": CARRYOVER_SUMMARY_SQL,
    "consolidated_prices": CONSOLIDATED_PRICES_SQL,
    "lowest_prior_price": LOWEST_PRIOR_PRICE_SQL,
    "weekly_price_alerts": WEEKLY_PRICE_ALERTS_SQL,
    "price_history_periods": PRICE_HISTORY_PERIODS_SQL,
    "markdown_history": MARKDOWN_HISTORY_SQL,
    "price_book_update": PRICE_BOOK_UPDATE_SQL,
    "sell_through_vs_goal": SELL_THROUGH_VS_GOAL_SQL,
    "reseller_market_gaps": RESELLER_MARKET_GAPS_SQL,
    "pricing_outcomes": PRICING_OUTCOMES_SQL,
    "leaked_exclusions": LEAKED_EXCLUSIONS_SQL,
    "rule_alternatives": RULE_ALTERNATIVES_SQL,
}
