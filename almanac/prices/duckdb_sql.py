"""Independent reference implementations of the price queries, in DuckDB SQL over the input tables."""

from almanac.functions.duckdb_sql import trim_whitespace, nan_to_null

_PRICES = nan_to_null("min_price", "max_price", "avg_price")
_SEASON = "date_time BETWEEN '2023-10-01' AND '2024-01-30'"
_RUN_TIME = "2024-01-31 07:30:00"
_SHORT_UNIT = (
    "replace(" + trim_whitespace("string_split(m.unit_th, '/')[2]") + ", '.', '')"
)


def translation_sql(
    value_column: str, term_expr: str, lookup_key: str, dictionary: str = "mapping_list"
) -> str:
    matching_rows = (
        f"{dictionary} m WHERE {term_expr} IS NOT DISTINCT FROM {lookup_key}"
    )
    return f"(SELECT first(m.{value_column} ORDER BY m.id DESC) FROM {matching_rows})"


def unit_sql(dictionary: str = "mapping_list") -> str:
    translated = translation_sql("unit_en", _SHORT_UNIT, "unit_name", dictionary)
    return f"coalesce({translated}, currency_code || '/' || unit_name_en)"


def _products_sql(prices: str, dictionary: str = "mapping_list") -> str:
    return f"""
    SELECT product_id AS id, product_name AS name_th, p.category_name AS group_name, price_type AS category_name,
        {translation_sql("name_en", "m.name_th", "product_name", dictionary)} AS name_en,
        {translation_sql("group_type_en", "m.group_type_th", "p.category_name", dictionary)} AS group_name_en,
        {translation_sql("category_en", "m.category_th", "price_type", dictionary)} AS category_name_en,
        NULL::VARCHAR AS product_desc_en, NULL::VARCHAR AS product_desc_th,
        TIMESTAMP '{_RUN_TIME}' AS created_datetime, TIMESTAMP '{_RUN_TIME}' AS updated_datetime
    FROM (
        SELECT category_name, price_type, product_id, product_name FROM {prices}
        WHERE {_SEASON} AND product_id IS NOT NULL GROUP BY 1, 2, 3, 4
        QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY min(row_seq) DESC) = 1) p"""


def _quotes_sql(
    prices: str, run_time: str, last_id: str = "0", dictionary: str = "mapping_list"
) -> str:
    return f"""
    SELECT {last_id} + row_number() OVER (ORDER BY first_seq) AS id, product_id,
        date_trunc('second', date_time) AS date,
        max_price AS price_max, min_price AS price_min, unit_name AS unit_th, {unit_sql(dictionary)} AS unit,
        TIMESTAMP '{run_time}' AS created_datetime, TIMESTAMP '{run_time}' AS updated_datetime
    FROM (
        SELECT date_time, product_id, {nan_to_null("max_price", "min_price")}, unit_name, currency_code, unit_name_en,
            min(row_seq) AS first_seq
        FROM {prices} GROUP BY ALL)"""


_LATEST_QUOTE_FILTER = "QUALIFY product_id IS NULL OR row_number() OVER (PARTITION BY product_id, date ORDER BY id DESC) = 1"

SERVING_DIMENSIONS = """
SELECT dim_table, id, name_th, name_en, category_id FROM price_dimensions
WHERE id IS NOT NULL AND dim_table IN ('dim_categories', 'dim_countries', 'dim_products', 'dim_units')
QUALIFY row_number() OVER (PARTITION BY dim_table, id ORDER BY snapshot_date DESC, row_seq DESC) = 1"""

LATEST_SNAPSHOTS = "FROM price_dimensions QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY dim_table)"

SERVING_FACTS = f"""
SELECT price_date, product_id, unit_id, {_PRICES}
FROM (
    FROM fact_daily_prices WHERE price_date BETWEEN '2023-12-01' AND '2024-01-20'
    UNION ALL FROM fact_daily_prices WHERE price_date BETWEEN '2024-01-15' AND '2024-01-30')
QUALIFY product_id IS NULL OR row_number() OVER (PARTITION BY price_date, product_id ORDER BY row_seq DESC) = 1"""

DATABASE_FACTS = f"FROM ({SERVING_FACTS}) WHERE product_id IS NOT NULL"

_SYNCED_PRICES = f"""
SELECT * REPLACE ({_PRICES}) FROM daily_product_prices WHERE {_SEASON}
QUALIFY product_id IS NULL OR row_number() OVER (PARTITION BY date_time, product_id ORDER BY row_seq DESC) = 1"""

SERVING_FINISHED_PRICES = f"SELECT * EXCLUDE (row_seq) FROM ({_SYNCED_PRICES})"

PRICE_EXTRACTS = f"""
SELECT * REPLACE ({_PRICES}) FROM (
    SELECT 'trade' AS extract_name, * FROM daily_product_prices
    WHERE price_type_en != 'RETAIL' AND date_time >= '2023-12-01'
    UNION ALL SELECT 'suspect', * FROM daily_product_prices
    WHERE min_price <= 0 OR product_id IS NULL OR suffix(product_name, ' ')
    UNION ALL SELECT 'listed', * FROM daily_product_prices
    WHERE product_id IN (SELECT id FROM price_dimensions WHERE dim_table = 'dim_products'))
QUALIFY product_id IS NULL OR date_time IS NULL
    OR row_seq = max(row_seq) OVER (PARTITION BY extract_name, date_time, product_id)"""

PRICE_CHANGES = f"""
WITH snapshots AS (
    SELECT *, dense_rank() OVER (PARTITION BY dim_table ORDER BY snapshot_date) AS load_no FROM price_dimensions
),
facts AS (SELECT * REPLACE ({_PRICES}) FROM fact_daily_prices WHERE price_date IS NOT NULL),
loads AS (
    SELECT dim_table AS table_name, * FROM snapshots WHERE id IS NOT NULL
    UNION ALL BY NAME (
        SELECT 'fact_daily_prices' AS table_name, 1 AS load_no, * FROM facts
        WHERE price_date < '2024-01-30' AND product_id IS NOT NULL
        QUALIFY row_seq = min(row_seq) OVER (PARTITION BY price_date, product_id))
    UNION ALL BY NAME SELECT 'fact_daily_prices' AS table_name, unnest([2, 3]) AS load_no, * FROM facts
),
winners AS (
    SELECT *, coalesce(id, product_id) IS NULL AS keyless,
        (true, name_th, name_en, category_id, unit_id, min_price, max_price, avg_price) AS content
    FROM loads
    QUALIFY keyless OR row_seq = max(row_seq) OVER (PARTITION BY table_name, load_no, id, price_date, product_id)
),
judged AS (
    SELECT *, lag(content) OVER (PARTITION BY table_name, id, price_date, product_id ORDER BY load_no) AS stored
    FROM winners
)
SELECT table_name, load_no::INT AS load_no, row_seq,
    CASE WHEN keyless THEN 'append' WHEN stored IS NULL THEN 'insert' ELSE 'update' END AS change,
    id, name_th, name_en, category_id, price_date, product_id, unit_id, min_price, max_price, avg_price
FROM judged WHERE keyless OR content IS DISTINCT FROM stored"""

APPENDED_BATCHES = """
SELECT coalesce(price_date::VARCHAR, 'undated') AS batch, sum(times)::BIGINT AS batch_rows,
    count(*) FILTER (times > 1 AND price_date IS NOT NULL AND product_id IS NOT NULL) AS repeated_keys,
    if(repeated_keys = 0, batch_rows, 0) AS rows_stored
FROM (SELECT price_date, product_id, count(*) AS times FROM fact_daily_prices GROUP BY ALL) GROUP BY 1"""

PRODUCT_TABLE = _products_sql("daily_product_prices")

PRODUCT_PRICE_TABLE = f"FROM ({_quotes_sql(f'daily_product_prices WHERE {_SEASON}', _RUN_TIME)}) {_LATEST_QUOTE_FILTER}"

RELOADED_PRODUCT_PRICE_TABLE = f"""
WITH earlier AS (FROM daily_product_prices WHERE date_time BETWEEN '2023-10-01' AND '2024-01-15'),
first_run AS ({_quotes_sql("earlier", "2024-01-16 07:30:00")}),
overlapping AS (FROM daily_product_prices WHERE date_time BETWEEN '2024-01-01' AND '2024-01-30')
FROM (FROM first_run UNION ALL {_quotes_sql("overlapping", _RUN_TIME, "(SELECT count(*) FROM first_run)")})
    {_LATEST_QUOTE_FILTER}"""

# DuckDB can't parse CSV from a column, so the next two queries also require a loaded_dictionary table
# containing the dictionary after its CSV files have been applied.
LOADED_DICTIONARY = "FROM loaded_dictionary"

PRICED_PRODUCTS = f"""
WITH synced AS ({_SYNCED_PRICES}),
prices AS (FROM ({_quotes_sql("synced", _RUN_TIME, dictionary="loaded_dictionary")}) {_LATEST_QUOTE_FILTER})
SELECT product_id, date, prices.id AS price_id, price_min, price_max, unit, name_th, name_en, group_name_en,
    category_name_en
FROM prices JOIN ({_products_sql("synced", "loaded_dictionary")}) products ON products.id = product_id"""

_ENTRIES = f"""
entries(id, field, term, value) AS (
    SELECT id, 'name', name_th, name_en FROM mapping_list
    UNION ALL SELECT id, 'group', group_type_th, group_type_en FROM mapping_list
    UNION ALL SELECT id, 'category', category_th, category_en FROM mapping_list
    UNION ALL SELECT id, 'unit', {_SHORT_UNIT}, unit_en FROM mapping_list m
)"""

UNTRANSLATED_TERMS = f"""
WITH {_ENTRIES},
used AS (
    SELECT unnest(['name', 'group', 'category', 'unit']) AS field,
        unnest([product_name, category_name, price_type, unit_name]) AS term, product_id, date_time
    FROM daily_product_prices
)
SELECT field, term, if(id IS NULL, 'no_row', 'null_value') AS reason, count(*) AS price_rows,
    count(DISTINCT product_id) AS products, max(date_time) AS last_seen
FROM used LEFT JOIN (FROM entries QUALIFY id = max(id) OVER (PARTITION BY field, term)) USING (field, term)
WHERE term IS NOT NULL AND value IS NULL GROUP BY ALL"""

EFFECTIVE_TRANSLATIONS = f"""
WITH {_ENTRIES}
SELECT field, term, first(value ORDER BY id DESC) AS translation, max(id) AS mapping_id
FROM entries WHERE term IS NOT NULL GROUP BY field, term"""

CONFLICTING_TERMS = f"""
WITH {_ENTRIES}
SELECT field, term, count(*) AS mapping_rows, count(DISTINCT [value]) AS translations, max(id) AS winning_id,
    winning_value, count(*) FILTER (value IS NOT DISTINCT FROM winning_value) AS agreeing_rows
FROM (SELECT *, first(value) OVER (PARTITION BY field, term ORDER BY id DESC) AS winning_value FROM entries)
WHERE term IS NOT NULL GROUP BY field, term, winning_value HAVING translations > 1"""


def _latest_daily_rows_sql(condition: str = "true") -> str:
    return f"""
    SELECT *, date_time::DATE AS date, avg_price AS price FROM daily_product_prices
    WHERE product_id IS NOT NULL AND date_time IS NOT NULL AND {condition}
    QUALIFY row_number() OVER (PARTITION BY product_id, date ORDER BY date_time DESC, row_seq DESC) = 1"""


_CLOSING = (
    f"closing AS ({_latest_daily_rows_sql('isfinite(avg_price) AND avg_price > 0')})"
)
_SERIES_WINDOW = "WINDOW series AS (PARTITION BY product_id ORDER BY date)"

PRODUCT_VERSIONS = f"""
WITH days AS (SELECT *, [product_name, category_name, price_type, unit_name] AS state FROM ({_latest_daily_rows_sql()})),
marked AS (SELECT *, state IS DISTINCT FROM lag(state) OVER series AS changed FROM days {_SERIES_WINDOW}),
numbered AS (SELECT *, (count(*) FILTER (changed) OVER series)::INT AS version FROM marked {_SERIES_WINDOW})
SELECT product_id, version, min(date) AS valid_from,
    lead(min(date)) OVER (PARTITION BY product_id ORDER BY version) AS valid_to, count(*) AS days_seen,
    product_name, category_name, price_type, unit_name
FROM numbered GROUP BY product_id, version, product_name, category_name, price_type, unit_name"""

ALIAS_GROUPS = f"""
WITH RECURSIVE names AS (
    SELECT DISTINCT product_id, price_type, nullif({trim_whitespace("product_name")}, '') AS name
    FROM daily_product_prices WHERE product_id IS NOT NULL
),
links AS (SELECT DISTINCT a.product_id AS one, b.product_id AS other
    FROM names a JOIN names b USING (price_type, name)),
reach(one, other) AS (
    SELECT product_id, product_id FROM names
    UNION SELECT reach.one, links.other FROM reach JOIN links ON reach.other = links.one
)
SELECT one AS product_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY 1"""

PRICE_DISAGREEMENTS = f"""
WITH fact AS (
    SELECT row_seq, price_date, product_id, {_PRICES} FROM fact_daily_prices
    WHERE price_date IS NOT NULL AND product_id IS NOT NULL
    QUALIFY row_seq = max(row_seq) OVER (PARTITION BY price_date, product_id)
),
gold AS (
    SELECT row_seq, date AS price_date, product_id, {_PRICES} FROM ({_latest_daily_rows_sql()})
    WHERE date BETWEEN (SELECT min(price_date) FROM fact) AND (SELECT max(price_date) FROM fact)
)
SELECT price_date, product_id,
    CASE WHEN g.row_seq IS NULL THEN 'only_fact' WHEN f.row_seq IS NULL THEN 'only_gold' ELSE 'differs' END AS status,
    f.min_price AS fact_min, f.max_price AS fact_max, f.avg_price AS fact_avg,
    g.min_price AS gold_min, g.max_price AS gold_max, g.avg_price AS gold_avg
FROM fact f FULL JOIN gold g USING (price_date, product_id)
WHERE status != 'differs' OR [fact_min, fact_max, fact_avg] IS DISTINCT FROM [gold_min, gold_max, gold_avg]"""

UNRESOLVED_KEYS = f"""
SELECT dim_table, id,
    if(EXISTS (FROM price_dimensions d WHERE d.dim_table = used.dim_table AND d.id = used.id), 'retired',
        'unknown') AS status,
    count(*) AS fact_rows, min(price_date) AS first_date, max(price_date) AS last_date
FROM (
    SELECT unnest(['dim_products', 'dim_units']) AS dim_table, unnest([product_id, unit_id]) AS id, price_date
    FROM fact_daily_prices) used
ANTI JOIN ({LATEST_SNAPSHOTS}) USING (dim_table, id)
WHERE id IS NOT NULL GROUP BY dim_table, id"""

PRICE_BOARD = f"""
WITH {_CLOSING}
SELECT product_id, product_name, {translation_sql("name_en", "m.name_th", "product_name")} AS name_en, unit_name,
    currency_code, date AS price_date, price, (DATE '2024-01-30' - date)::INT AS age_days,
    lag(date) OVER series AS previous_date, lag(price) OVER series AS previous_price,
    price / previous_price AS price_ratio
FROM closing WHERE date <= '2024-01-30' {_SERIES_WINDOW} QUALIFY date = max(date) OVER (PARTITION BY product_id)"""

FILLED_CALENDAR = f"""
WITH {_CLOSING},
calendar AS (
    SELECT product_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM closing
    GROUP BY 1
)
SELECT d.product_id, d.date, price, (d.date - c.date)::INT AS age_days,
    avg(price) OVER (PARTITION BY d.product_id ORDER BY d.date ROWS 6 PRECEDING) AS mean_7d
FROM calendar d ASOF JOIN closing c ON d.product_id = c.product_id AND d.date >= c.date"""

PRICE_OUTLIERS = f"""
WITH {_CLOSING}
SELECT c.product_id, c.date, c.price, count(*) AS history_days, median(earlier.price) AS median_price,
    CASE WHEN c.price > 3 * median_price THEN 'high' WHEN c.price < median_price / 3 THEN 'low' END AS direction
FROM closing c JOIN closing earlier ON c.product_id = earlier.product_id AND c.date - earlier.date BETWEEN 1 AND 30
GROUP BY 1, 2, 3 HAVING history_days >= 5 AND direction IS NOT NULL"""

MONTHLY_SUMMARY = f"""
WITH {_CLOSING}
SELECT product_id, date_trunc('month', date)::DATE AS month, count(*) AS priced_days,
    arg_min(price, date) AS open_price,
    arg_max(price, date) AS close_price, min(price) AS low_price, max(price) AS high_price, avg(price) AS mean_price,
    median(price) AS median_price
FROM closing GROUP BY 1, 2"""

CATEGORY_INDEX = f"""
WITH {_CLOSING}
SELECT c.category_id, c.date, count(*) AS products, geomean(c.price / earlier.price) AS daily_factor,
    100 * product(daily_factor) OVER (PARTITION BY c.category_id ORDER BY c.date) AS price_index
FROM closing c JOIN closing earlier ON c.product_id = earlier.product_id AND c.date = earlier.date + 1
    AND c.unit_id IS NOT DISTINCT FROM earlier.unit_id AND c.currency_code IS NOT DISTINCT FROM earlier.currency_code
WHERE c.category_id IS NOT NULL GROUP BY 1, 2"""

RETAIL_MARKUPS = f"""
WITH {_CLOSING},
sides AS (
    SELECT date, product_name, unit_name, currency_code, price_type_en, count(*) AS products, avg(price) AS price
    FROM closing GROUP BY ALL
)
SELECT date, product_name, unit_name, currency_code, r.products AS retail_products, w.products AS wholesale_products,
    r.price AS retail_price, w.price AS wholesale_price, r.price / w.price AS markup
FROM sides r JOIN sides w USING (date, product_name, unit_name, currency_code)
WHERE r.price_type_en = 'RETAIL' AND w.price_type_en = 'WHOLESALE'"""

PRICES_TO_PREDICT = f"""
WITH {_CLOSING}
SELECT product_id, date, price, lag(price) OVER series AS previous_price FROM closing {_SERIES_WINDOW}
QUALIFY date >= '2024-01-01' AND previous_price IS NOT NULL"""

_COPY_RANGE = "BETWEEN TIMESTAMP '1995-01-01' AND TIMESTAMP '2024-01-30'"


def _replace_nan_sql(*columns: str) -> str:
    return f"* REPLACE ({', '.join(f'if(isnan({column}), NULL, {column}) AS {column}' for column in columns)})"


COPIED_TABLES = f"""
SELECT 'customer' AS table_name, {_replace_nan_sql("c_acctbal")} FROM customer
UNION ALL BY NAME SELECT 'part' AS table_name, {_replace_nan_sql("p_retailprice")} FROM part
UNION ALL BY NAME (
    SELECT 'orders' AS table_name, {_replace_nan_sql("o_totalprice")} FROM orders WHERE o_orderdate {_COPY_RANGE}
    QUALIFY o_custkey IS NULL OR o_orderkey = max(o_orderkey) OVER (PARTITION BY o_orderdate, o_custkey))
UNION ALL BY NAME (
    SELECT 'fact_daily_prices' AS table_name, {_replace_nan_sql("min_price", "max_price", "avg_price")}
    FROM fact_daily_prices WHERE price_date {_COPY_RANGE}
    QUALIFY product_id IS NULL OR row_seq = max(row_seq) OVER (PARTITION BY price_date, product_id))"""

DIMENSIONS_BY_CONFLICT_RULE = """
WITH RECURSIVE keyed AS (FROM price_dimensions WHERE id IS NOT NULL),
ends AS (
    SELECT *, first(name_en) OVER newest AS last_name, first(snapshot_date) OVER newest AS last_date FROM keyed
    WINDOW newest AS (PARTITION BY dim_table, id ORDER BY snapshot_date DESC, row_seq DESC)
    QUALIFY lead(row_seq) OVER newest IS NULL
),
snapshots AS (
    SELECT dim_table, snapshot_date, list(id) AS ids,
        rank() OVER (PARTITION BY dim_table ORDER BY snapshot_date) AS turn
    FROM keyed GROUP BY dim_table, snapshot_date
),
inserts AS (
    SELECT DISTINCT dim_table, 0::BIGINT AS turn, NULL::DATE AS snapshot_date, false AS taken, []::VARCHAR[] AS held
    FROM snapshots
    UNION ALL
    SELECT dim_table, s.turn, s.snapshot_date, len(ids) = list_unique(ids) AND NOT list_has_any(ids, held) AS fits,
        if(fits, held || ids, held)
    FROM inserts i JOIN snapshots s USING (dim_table) WHERE s.turn = i.turn + 1
)
SELECT 'skip' AS rule, * EXCLUDE (last_name, last_date) FROM ends
UNION ALL SELECT 'update', * EXCLUDE (last_name, last_date) REPLACE (last_name AS name_en, last_date AS snapshot_date)
FROM ends
UNION ALL SELECT 'insert', * FROM keyed SEMI JOIN (FROM inserts WHERE taken) USING (dim_table, snapshot_date)
UNION ALL SELECT 'replace', * FROM keyed k
WHERE snapshot_date = (SELECT max(snapshot_date) FROM price_dimensions d WHERE d.dim_table = k.dim_table)"""
