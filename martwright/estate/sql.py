"""Independent DuckDB SQL reference implementations of the real-estate queries, used in tests."""

# Unicode whitespace, for use inside a regex character class.
_SPACE = r"\t-\r\x{85}\pZ"


def _strict_district_sql(prefixes: str) -> str:
    prefix = (
        rf"replace(trim(regexp_extract(address, '^({prefixes})', 1), ' '), '.', '\.')"
    )
    return f"""CASE WHEN regexp_matches(address, '^({prefixes})')
        THEN trim(nullif(regexp_extract(address, {prefix} || ' ([^,]+)', 1), ''), ' ')
        ELSE 'Другой' END"""


def _trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{_SPACE}]+|[{_SPACE}]+$', '', 'g')"


def _lenient_district_sql() -> str:
    prefix_pattern = r"'^([гкпдс]\.|ст\.|клх )'"
    remainder = _trim_sql(f"regexp_replace(address, {prefix_pattern}, '')")
    name = f"regexp_extract({remainder}, '^([А-Яа-яЁё{_SPACE}-]+?)(?:,|[{_SPACE}]+[д.,])', 1)"
    first_word = f"regexp_extract(split_part({remainder}, ',', 1), '[^{_SPACE}]+')"
    return f"""CASE WHEN regexp_matches(address, {prefix_pattern})
        THEN coalesce(nullif({_trim_sql(name)}, ''), nullif({first_word}, '')) ELSE 'Другой' END"""


def _deals_sql(district_expr: str) -> str:
    return f"""
    SELECT * FROM estate_transactions
    JOIN (SELECT *, {district_expr} AS district FROM estate_properties) USING (property_id)
    WHERE district <> 'Другой'"""


def _round_sql(expr: str, scale: int) -> str:
    return f"try_cast(round(({expr})::DECIMAL(38, 6), {scale}) AS DECIMAL(18, {scale}))"


def _fences_sql(district_expr: str) -> str:
    return f"""
    WITH deals AS ({_deals_sql(district_expr)}),
    boxes AS (
        SELECT district, count(*) AS deal_count, quantile_cont(price::DOUBLE, 0.25) AS q1,
            quantile_cont(price::DOUBLE, 0.5) AS median, quantile_cont(price::DOUBLE, 0.75) AS q3
        FROM deals GROUP BY district ORDER BY deal_count DESC, district LIMIT 10)
    SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM deals JOIN boxes USING (district)"""


def _boxplot_sql(district_expr: str) -> str:
    return f"""
    SELECT district, deal_count, q1, median, q3,
        least(min(price) FILTER (price >= low), q1) AS whisker_low,
        greatest(max(price) FILTER (price <= high), q3) AS whisker_high,
        count(*) FILTER (price NOT BETWEEN low AND high) AS outlier_count
    FROM ({_fences_sql(district_expr)}) GROUP BY district, deal_count, q1, median, q3"""


_SIX = _strict_district_sql(r"[гкпдс]\.|клх ")
_THREE = _strict_district_sql(r"[гкп]\.")
_LENIENT = _lenient_district_sql()

STRICT_DISTRICTS = f"""
SELECT property_id, {_SIX} AS district_six, {_THREE} AS district_three FROM estate_properties
"""

LENIENT_DISTRICTS = f"SELECT property_id, {_LENIENT} AS district FROM estate_properties"

DEAL_FACTS = f"""
SELECT transaction_id, property_id, district, property_type, price,
    price / nullif(area, 0) AS price_per_sqm, area, deal_date,
    (year(deal_date) * 4 + quarter(deal_date))::INT AS quarter_num
FROM ({_deals_sql(_SIX)})
"""

QUARTERLY_CHANGES = f"""
WITH means AS (
    SELECT district, property_type, quarter_num, avg(price_per_sqm) AS mean
    FROM ({DEAL_FACTS}) WHERE property_type IS NOT NULL AND deal_date IS NOT NULL GROUP BY ALL),
changes AS (
    SELECT later.district, later.property_type, later.quarter_num, later.mean AS avg_price_per_sqm,
        (later.mean - earlier.mean) / nullif(earlier.mean, 0) * 100 AS price_change_quarter
    FROM means later ASOF LEFT JOIN means earlier
        ON later.district = earlier.district AND later.property_type = earlier.property_type
        AND later.quarter_num > earlier.quarter_num)
SELECT *, quarter_num IS NOT DISTINCT FROM
    max(quarter_num) FILTER (price_change_quarter IS NOT NULL)
    OVER (PARTITION BY district, property_type) AS is_latest
FROM changes
"""

PRICE_MART = f"""
SELECT district, property_type, {_round_sql("avg(price_per_sqm)", 0)} AS avg_price_per_sqm,
    median(price::DOUBLE) AS median_price, count(*) AS total_deals,
    {_round_sql("avg(area)", 1)} AS avg_area,
    (SELECT {_round_sql("price_change_quarter", 2)} FROM ({QUARTERLY_CHANGES}) quarters
        WHERE is_latest AND quarters.district = facts.district
        AND quarters.property_type = facts.property_type) AS price_change_quarter
FROM ({DEAL_FACTS}) facts WHERE property_type IS NOT NULL
GROUP BY district, property_type
"""

TOP_PRICED_DISTRICTS = f"""
SELECT (row_number() OVER (ORDER BY avg_price_per_sqm DESC, district, property_type))::INT
        AS price_rank,
    district, property_type, avg_price_per_sqm, total_deals,
    avg_price_per_sqm::DOUBLE / nullif(max(avg_price_per_sqm) OVER (), 0) AS ratio_to_max
FROM ({PRICE_MART}) WHERE avg_price_per_sqm IS NOT NULL
QUALIFY price_rank <= 15
"""

DEALS_BY_PROPERTY_TYPE = f"""
SELECT property_type, count(*) AS total_deals,
    (row_number() OVER (ORDER BY count(*) DESC, property_type))::INT AS sort_order
FROM ({DEAL_FACTS}) WHERE property_type IS NOT NULL GROUP BY property_type
"""

PRICE_TREND_WITH_COUNTS = """
SELECT date_trunc('quarter', deal_date)::DATE AS quarter_start, property_type,
    count(*) AS deal_count, avg(price / area) AS avg_price_per_sqm
FROM estate_transactions JOIN estate_properties USING (property_id)
WHERE deal_date IS NOT NULL AND area > 0 GROUP BY ALL
"""

PRICE_TREND = f"SELECT * EXCLUDE (deal_count) FROM ({PRICE_TREND_WITH_COUNTS})"

BOXPLOT = _boxplot_sql(_THREE)

LENIENT_BOXPLOT = _boxplot_sql(_LENIENT)

PRICE_OUTLIERS = f"""
SELECT transaction_id, district, price, if(price < low, 'low', 'high') AS side,
    if(price < low, low, high) AS fence
FROM ({_fences_sql(_THREE)}) WHERE price NOT BETWEEN low AND high
"""

PLOTTED_VALUES = f"""
SELECT 'top_priced_districts' AS chart, district AS label, property_type AS series,
    avg_price_per_sqm::DOUBLE AS amount
FROM ({TOP_PRICED_DISTRICTS})
UNION ALL
SELECT 'quarterly_price_trend', quarter_start::VARCHAR, property_type, avg_price_per_sqm
FROM ({PRICE_TREND})
UNION ALL
SELECT 'deals_by_property_type', property_type, 'total_deals', total_deals
FROM ({DEALS_BY_PROPERTY_TYPE})
UNION ALL
SELECT 'district_price_boxplot', district,
    unnest(['whisker_low', 'q1', 'median', 'q3', 'whisker_high']),
    unnest([whisker_low, q1, median, q3, whisker_high])
FROM ({BOXPLOT})
"""

DISTRICT_COVERAGE = f"""
SELECT district, count(*) AS deal_count, count(*) OVER () AS district_count,
    row_number() OVER (ORDER BY count(*) DESC, district) <= 10 AS is_top,
    row_number() OVER (ORDER BY district) <= 15 AS is_example
FROM ({_deals_sql(_LENIENT)}) GROUP BY district
"""

_PRICE_RECORDS = """
SELECT * FROM price_history
WHERE property_id IS NOT NULL AND change_date IS NOT NULL AND new_price IS NOT NULL"""

_DAILY_PRICES = f"""
SELECT DISTINCT ON (property_id, change_date) * FROM ({_PRICE_RECORDS})
ORDER BY price_history_id DESC"""

CURRENT_PRICES = f"""
SELECT DISTINCT ON (property_id) property_id, price_history_id, change_date, new_price
FROM ({_PRICE_RECORDS}) ORDER BY change_date DESC, price_history_id DESC
"""

PRICE_PERIODS = f"""
SELECT property_id, change_date AS valid_from, lead(change_date) OVER days AS valid_to, new_price,
    lag(new_price) OVER days AS previous_price,
    (new_price - previous_price) / nullif(previous_price, 0) * 100 AS change_pct
FROM ({_DAILY_PRICES}) WINDOW days AS (PARTITION BY property_id ORDER BY change_date)
"""

DEALS_AGAINST_LISTINGS = f"""
SELECT DISTINCT ON (transaction_id) transaction_id, deal.property_id, deal_date, price,
    change_date AS listed_on, new_price AS listed_price,
    (price - new_price) / nullif(new_price, 0) * 100 AS premium_pct
FROM estate_transactions deal LEFT JOIN ({_DAILY_PRICES}) listing
    ON deal.property_id = listing.property_id AND change_date <= deal_date
ORDER BY change_date DESC
"""

# Properties whose owner_info is a JSON array of objects, with the parsed entries.
_OBJECT_LISTS = """
SELECT * FROM (
    SELECT property_id, area, json_extract(document, '$[*]') AS entries
    FROM (SELECT *, if(json_valid(owner_info), owner_info, NULL) AS document FROM estate_properties)
    WHERE json_type(document) = 'ARRAY')
WHERE len([e FOR e IN entries IF json_type(e) IS DISTINCT FROM 'OBJECT']) = 0"""

_PARSEABLE_OWNER_LISTS = f"""
SELECT * FROM ({_OBJECT_LISTS})
WHERE len([e FOR e IN entries
    IF json_type(e, '$.owner_id') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
    OR json_type(e, '$.share') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')]) = 0"""

OWNER_LIST_ENTRIES = f"""
SELECT property_id, entry_no::INT AS entry_no, try_cast(entry ->> 'owner_id' AS BIGINT) AS owner_id,
    try_cast(entry ->> 'share' AS DOUBLE) AS share, area
FROM (
    SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no
    FROM ({_PARSEABLE_OWNER_LISTS}))
"""

REFERENCED_OWNERS = f"""
SELECT DISTINCT property_id, owner_id
FROM (SELECT property_id, unnest(entries) AS entry FROM ({_OBJECT_LISTS}))
JOIN estate_owners ON owner_id = try_cast(entry ->> 'owner_id' AS BIGINT)
WHERE json_type(entry, '$.owner_id') IN ('BIGINT', 'UBIGINT')
"""

OWNER_SHARES = f"""
SELECT property_id, entry_no, entry.owner_id, share, full_name,
    known.owner_id IS NOT NULL AS owner_known
FROM ({OWNER_LIST_ENTRIES}) entry LEFT JOIN estate_owners known ON entry.owner_id = known.owner_id
"""

OWNER_LIST_ENCODINGS = f"""
SELECT property_id, count(*)::INT AS owner_count,
    string_agg(owner_id, ',' ORDER BY owner_id) AS owner_ids,
    to_json(list({{owner_id: owner_id, share: share}} ORDER BY owner_id))::VARCHAR AS owner_json
FROM (
    SELECT property_id, owner_id, round(sum(share::DECIMAL(30, 12)), 2)::DOUBLE AS share
    FROM ({OWNER_LIST_ENTRIES}) WHERE owner_id IS NOT NULL AND share IS NOT NULL GROUP BY ALL)
GROUP BY property_id
"""

EXCHANGE_RECORDS = """
SELECT owner_id, 'Владелец_' || owner_id AS entity_id,
    'Владелец_' || replace(full_name, ' ', '_') AS name_id,
    passport_series || ' ' || passport_number AS passport,
    replace(address, chr(10), ', ') AS address_line
FROM estate_owners
"""

PORTFOLIOS = f"""
SELECT owner_id, count(DISTINCT property_id) AS property_count,
    coalesce(sum(share * area), 0) AS owned_area,
    coalesce(sum(share * new_price), 0) AS listed_value
FROM estate_owners LEFT JOIN ({OWNER_LIST_ENTRIES}) USING (owner_id)
LEFT JOIN ({CURRENT_PRICES}) USING (property_id)
GROUP BY owner_id
"""

DUPLICATE_KEYS = """
SELECT table_name, key_name, key_value, count(*) AS row_count, min(id) AS first_id
FROM (
    SELECT 'estate_owners', 'primary', owner_id::VARCHAR, owner_id FROM estate_owners
    UNION ALL SELECT 'estate_owners', 'passport', passport_series || ' ' || passport_number,
        owner_id FROM estate_owners
    UNION ALL SELECT 'estate_properties', 'primary', property_id, property_id FROM estate_properties
    UNION ALL SELECT 'estate_properties', 'cadastral', cadastral_number, property_id
        FROM estate_properties
    UNION ALL SELECT 'price_history', 'primary', price_history_id, price_history_id
        FROM price_history
    UNION ALL SELECT 'estate_transactions', 'primary', transaction_id, transaction_id
        FROM estate_transactions
) AS keyed (table_name, key_name, key_value, id)
WHERE key_value IS NOT NULL GROUP BY ALL HAVING row_count > 1
"""

_REFERENCES = """
SELECT *, if(column_name = 'property_id',
    id IN (SELECT property_id FROM estate_properties),
    id IN (SELECT owner_id FROM estate_owners)) AS resolves
FROM (
    SELECT 'estate_transactions' AS table_name, transaction_id AS row_id,
        unnest(['property_id', 'seller_id', 'buyer_id']) AS column_name,
        unnest([property_id, seller_id, buyer_id]) AS id
    FROM estate_transactions
    UNION SELECT 'price_history', price_history_id, 'property_id', property_id FROM price_history)
WHERE id IS NOT NULL"""

FOREIGN_KEY_VIOLATIONS = f"""
SELECT table_name, row_id, column_name, id AS missing_id FROM ({_REFERENCES}) WHERE NOT resolves
"""

OWNERSHIP_PROBLEMS = f"""
SELECT property_id, 'unreadable' AS problem, NULL::INT AS entry_count
FROM estate_properties ANTI JOIN ({_PARSEABLE_OWNER_LISTS}) USING (property_id)
UNION ALL
SELECT property_id, 'no_owner', 0 FROM ({_PARSEABLE_OWNER_LISTS}) WHERE len(entries) = 0
UNION ALL
SELECT * FROM (
    SELECT property_id, unnest([
        if(NOT bool_and(owner_known), 'unknown_owner', NULL),
        if(count(owner_id) > count(DISTINCT owner_id), 'repeated_owner', NULL),
        if(count(*) FILTER (share > 0 AND share <= 1) < count(*), 'bad_share', NULL),
        if(abs(sum(coalesce(share, 0)::DECIMAL(30, 12)) - 1) > 0.000001, 'share_sum', NULL)
    ]) AS problem, count(*)::INT
    FROM ({OWNER_SHARES}) GROUP BY property_id)
WHERE problem IS NOT NULL
"""

DEAL_PARTY_PROBLEMS = f"""
WITH sales AS (
    SELECT * FROM estate_transactions SEMI JOIN estate_properties USING (property_id)
    WHERE seller_id IS NOT NULL)
SELECT transaction_id, 'self_sale' AS problem, property_id, seller_id
FROM sales WHERE seller_id = buyer_id
UNION ALL
SELECT transaction_id, 'seller_without_title', property_id, seller_id FROM sales
WHERE NOT EXISTS (
    FROM ({OWNER_LIST_ENTRIES}) entry
    WHERE entry.property_id = sales.property_id AND entry.owner_id = sales.seller_id)
AND NOT EXISTS (
    FROM estate_transactions purchase
    WHERE purchase.property_id = sales.property_id AND purchase.buyer_id = sales.seller_id
    AND purchase.deal_date < sales.deal_date)
"""

_LINKS = f"""
SELECT 'Владелец_' || owner_id AS subject, 'владеет_объектом' AS predicate,
    'Объект_' || property_id AS object
FROM ({REFERENCED_OWNERS})
UNION ALL
SELECT if(table_name = 'price_history', 'Архив_', 'Сделка_') || row_id,
    CASE WHEN table_name = 'price_history' THEN 'архив_привязан_к_объекту'
        WHEN column_name = 'seller_id' THEN 'продавец'
        WHEN column_name = 'buyer_id' THEN 'покупатель' ELSE 'относится_к_объекту' END,
    if(column_name = 'property_id', 'Объект_', 'Владелец_') || id
FROM ({_REFERENCES}) WHERE resolves"""

TRIPLES = f"""
SELECT DISTINCT * FROM (
    SELECT *, NULL::VARCHAR AS datatype FROM ({_LINKS})
    UNION ALL
    SELECT 'Владелец_' || owner_id, unnest(['rdf:type', 'фио', 'паспорт']),
        unnest(['Владелец', full_name, passport_series || ' ' || passport_number]),
        unnest([NULL, 'string', 'string'])
    FROM estate_owners
    UNION ALL
    SELECT 'Объект_' || property_id,
        unnest(['rdf:type', 'адрес', 'тип_объекта', 'площадь', 'комнаты', 'кадастровый_номер']),
        unnest(['ОбъектНедвижимости', address, property_type,
            area::VARCHAR::DECIMAL(38, 1)::VARCHAR, rooms::VARCHAR, cadastral_number]),
        unnest([NULL, 'string', 'string', 'float', 'int', 'string'])
    FROM estate_properties
    UNION ALL
    SELECT 'Сделка_' || transaction_id,
        unnest(['rdf:type', 'дата_сделки', 'цена_сделки', 'нотариус']),
        unnest(['Сделка', deal_date::VARCHAR, price::VARCHAR, notary]),
        unnest([NULL, 'string', 'int', 'string'])
    FROM estate_transactions
    UNION ALL
    SELECT 'Архив_' || price_history_id, unnest(['rdf:type', 'дата_изменения', 'новая_цена']),
        unnest(['ЦеновойАрхив', change_date::VARCHAR, new_price::VARCHAR]),
        unnest([NULL, 'string', 'int'])
    FROM price_history)
WHERE object IS NOT NULL
"""

CLASS_GRAPH = f"""
SELECT domain_class, range_class, labels[-1] AS label, array_to_string(labels, ', ') AS all_labels,
    (SELECT count(*) FROM ({_LINKS}) WHERE list_contains(labels, predicate)) AS link_count
FROM (VALUES
    ('Владелец', 'ОбъектНедвижимости', ['владеет_объектом']),
    ('Сделка', 'ОбъектНедвижимости', ['относится_к_объекту']),
    ('Сделка', 'Владелец', ['продавец', 'покупатель']),
    ('ЦеновойАрхив', 'ОбъектНедвижимости', ['архив_привязан_к_объекту'])
) AS pairs (domain_class, range_class, labels)
"""

PROPERTIES_AFTER_CSV = """
SELECT * REPLACE (
    nullif(address, '') AS address, nullif(property_type, '') AS property_type,
    nullif(cadastral_number, '') AS cadastral_number, nullif(owner_info, '') AS owner_info)
FROM estate_properties
"""

SEGMENT_PRICES = f"""
SELECT district, property_type, list(price ORDER BY price) AS prices
FROM ({DEAL_FACTS}) WHERE property_type IS NOT NULL AND price IS NOT NULL GROUP BY ALL
"""

VALUED_DEALS = """
SELECT transaction_id, deal_date >= DATE '2026-01-01' AS is_test, price, area
FROM estate_transactions JOIN estate_properties USING (property_id)
WHERE price > 0 AND area > 0 AND deal_date IS NOT NULL
"""

CO_OWNERS = f"""
WITH known AS (FROM ({OWNER_SHARES}) WHERE owner_known)
SELECT one.owner_id, other.owner_id FROM known one JOIN known other USING (property_id)
"""

DEAL_PARTIES = """
SELECT seller_id, buyer_id FROM estate_transactions
WHERE seller_id <> buyer_id AND seller_id IN (SELECT owner_id FROM estate_owners)
    AND buyer_id IN (SELECT owner_id FROM estate_owners)
"""

DEALS_AFTER_HANDOVER = """
SELECT deal.* REPLACE (nullif(notary, '') AS notary), floor_no,
    nullif(owner_info, '') AS owner_info, nullif(seller.full_name, '') AS seller_name,
    (SELECT count(DISTINCT price_history_id) FROM price_history listed
        WHERE listed.property_id = deal.property_id) AS price_records
FROM estate_transactions deal
LEFT JOIN estate_properties sold ON deal.property_id = sold.property_id
LEFT JOIN estate_owners seller ON seller_id = seller.owner_id
LEFT JOIN estate_owners buyer ON buyer_id = buyer.owner_id
WHERE deal.property_id IS NOT DISTINCT FROM sold.property_id
    AND seller_id IS NOT DISTINCT FROM seller.owner_id
    AND buyer_id IS NOT DISTINCT FROM buyer.owner_id
"""

NAMED_INDIVIDUALS = """
SELECT 'Владелец' AS class_name, 'Владелец_' || owner_id AS individual, full_name AS display_name
FROM estate_owners
UNION ALL SELECT 'ОбъектНедвижимости', 'Объект_' || property_id, address FROM estate_properties
"""


def _csv_records_sql(file_stem: str, table: str) -> str:
    return rf"""
    SELECT '{file_stem}.csv' AS file_name, 0::BIGINT AS record_no, string_agg(
        CASE name WHEN 'deal_date' THEN 'date' WHEN 'floor_no' THEN 'floor' ELSE name END,
        ',' ORDER BY cid) AS record_text
    FROM pragma_table_info('{table}')
    UNION ALL
    SELECT '{file_stem}.csv', row_number() OVER (ORDER BY key), array_to_string([
        if(regexp_matches(f, '[,"\r\n]'), '"' || replace(f, '"', '""') || '"', coalesce(f, ''))
        FOR f IN fields], ',')
    FROM (SELECT #1 AS key, list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS fields FROM {table})"""


SINGLE_FILE_RECORDS = f"""
{_csv_records_sql("owners", "estate_owners")}
UNION ALL {_csv_records_sql("properties", "estate_properties")}
UNION ALL {_csv_records_sql("price_history", "price_history")}
UNION ALL {_csv_records_sql("transactions", "estate_transactions")}
"""
