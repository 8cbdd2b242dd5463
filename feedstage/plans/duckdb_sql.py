"""Each job's result stated as DuckDB SQL over the store's tables, used to test the Spark jobs.

The SQL is written from the jobs' definitions, not from the Spark code: it
shares no parser or expression with the library, so agreement between the two
is evidence that both are right. Every constant reads views named after the
store's tables (``feed_files``, ``position_records``, ``transaction_records``,
``load_ledger``, ``target_columns``, ``feed_mappings``). Timestamps are
returned as UTC wall-clock ``TIMESTAMP`` values, as the Spark jobs return them in
a UTC session.

Jobs whose result is not fully determined (load run times, estimates, random
samples, learned scores) have no constant here; their tests check the bounds
they promise instead.
"""

from __future__ import annotations

# ---------------------------------------------------------------------------
# Cleaning rules as SQL text
# ---------------------------------------------------------------------------

_DECIMAL_SHAPE = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
_DATE_SHAPE = "^ *([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})([^0-9]|$)"
_MINUTE_SHAPE = "^ *([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})([^0-9]|$)"
_INT_SHAPE = "^ *([+-]?[0-9]+)([.][0-9]*)? *$"


def _q(name: str) -> str:
    return f'"{name}"'


def amount_sql(x: str) -> str:
    t = f"replace(trim({x}), ',', '')"
    return f"(CASE WHEN regexp_full_match({t}, '{_DECIMAL_SHAPE}') THEN TRY_CAST({t} AS DECIMAL(38,8)) END)"


def date_sql(x: str) -> str:
    def g(i: int) -> str:
        return f"regexp_extract({x}, '{_DATE_SHAPE}', {i})"
    return f"TRY_CAST({g(3)} || '-' || lpad({g(1)}, 2, '0') || '-' || lpad({g(2)}, 2, '0') AS DATE)"


def timestamp_sql(x: str) -> str:
    def g(i: int) -> str:
        return f"regexp_extract({x}, '{_MINUTE_SHAPE}', {i})"
    text = (f"{g(3)} || '-' || lpad({g(1)}, 2, '0') || '-' || lpad({g(2)}, 2, '0') || ' ' || "
            f"lpad({g(4)}, 2, '0') || ':' || lpad({g(5)}, 2, '0') || ':00'")
    return (f"(CASE WHEN TRY_CAST(NULLIF({g(4)}, '') AS INTEGER) < 24 AND TRY_CAST(NULLIF({g(5)}, '') AS INTEGER) < 60 "
            f"THEN TRY_CAST({text} AS TIMESTAMP) END)")


def int_sql(x: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({x}, '{_INT_SHAPE}', 1), '') AS INTEGER)"


def tb_sql(x: str) -> str:
    """Trimmed, NULL when blank."""
    return f"NULLIF(trim({x}), '')"


def tu_sql(x: str) -> str:
    """Trimmed and upper-cased, NULL when blank."""
    return f"upper(NULLIF(trim({x}), ''))"


def present_sql(x: str) -> str:
    return f"({x} IS NOT NULL AND trim({x}) <> '')"


def utc(x: str) -> str:
    return f"({x} AT TIME ZONE 'UTC')"


# Each feed's fields in output order: (source field, rule, output column).
POSITION_FIELDS = [
    ("providerid", "int", "providerid"), ("consolidationid", "text", "consolidationid"),
    ("provideraccountid", "text", "provideraccountid"), ("asof", "date", "asof"), ("cusip", "text", "cusip"),
    ("sedol", "text", "sedol"), ("isin", "text", "isin"), ("ticker", "text", "ticker"),
    ("securityname", "text", "securityname"), ("proprietary_id", "text", "proprietaryid"),
    ("assetclass", "text", "assetclass"), ("basecurrency", "text", "basecurrency"),
    ("localcurrency", "text", "localcurrency"), ("country", "text", "country"), ("shares", "amount", "shares"),
    ("price", "amount", "price"), ("marketvalue", "amount", "marketvalue"),
    ("accruedincome", "amount", "accruedincome"), ("costbasis", "amount", "costbasis"),
    ("gainloss", "amount", "gainloss"), ("auditstatus", "text", "auditstatus"),
    ("sourceorigin", "text", "sourceorigin"), ("sourceclassification", "text", "sourceclassification"),
    ("sourcefilename", "file", "sourcefilename"), ("localmarketvalue", "amount", "localmarketvalue"),
    ("localaccruedincome", "amount", "localaccruedincome"), ("localcostbasis", "amount", "localcostbasis"),
    ("localgainloss", "amount", "localgainloss"), ("localprice", "amount", "localprice"),
    ("createtime", "minute", "process_datetime"), ("figi", "text", "figi"),
    ("securitydescription", "text", "securitydescription"),
]
TRANSACTION_FIELDS = [
    ("providerid", "int", "providerid"), ("consolidationid", "text", "consolidationid"),
    ("provideraccountid", "text", "provideraccountid"), ("asof", "date", "asof"), ("postdate", "date", "postdate"),
    ("cusip", "text", "cusip"), ("sedol", "text", "sedol"), ("isin", "text", "isin"), ("ticker", "text", "ticker"),
    ("securityname", "text", "securityname"), ("assetclass", "text", "assetclass"),
    ("basecurrency", "text", "basecurrency"), ("localcurrency", "text", "localcurrency"),
    ("country", "text", "country"), ("trantype", "text", "trantype"), ("trancode", "text", "trancode"),
    ("trandescription", "text", "trandescription"), ("comment", "text", "comment"),
    ("cancelcode", "text", "cancelcode"), ("shares", "amount", "shares"), ("price", "amount", "price"),
    ("netamount", "amount", "netamount"), ("costbasis", "amount", "costbasis"), ("gainloss", "amount", "gainloss"),
    ("auditstatus", "text", "auditstatus"), ("sourceorigin", "text", "sourceorigin"),
    ("sourceclassification", "text", "sourceclassification"), ("proprietaryid", "text", "proprietaryid"),
    ("localprice", "amount", "localprice"), ("localnetamount", "amount", "localnetamount"),
    ("localcostbasis", "amount", "localcostbasis"), ("localgainloss", "amount", "localgainloss"),
    ("settledate", "date", "settledate"), ("tradedate", "date", "tradedate"),
    ("createtime", "minute", "process_datetime"), ("sourcefilename", "file", "sourcefilename"),
    ("figi", "text", "figi"), ("securitydescription", "text", "securitydescription"),
]
FIELDS = {"Position": POSITION_FIELDS, "Transaction": TRANSACTION_FIELDS}
RECORDS = {"Position": "position_records", "Transaction": "transaction_records"}
RULES = {
    "int": int_sql, "date": date_sql, "minute": timestamp_sql, "amount": amount_sql,
    "text": lambda x: x, "file": lambda x: "url_decode(path)",
}


def parsed_fields(feed: str) -> list[str]:
    """Source fields that go through a parser, ascending."""
    return sorted(src for src, rule, _ in FIELDS[feed] if rule in ("int", "date", "minute", "amount"))


def cleaned_select(feed: str) -> str:
    return ", ".join(f"{RULES[rule](_q(src))} AS {_q(out)}" for src, rule, out in FIELDS[feed])


CURRENT = "superseded_time IS NULL"
PENDING = (
    "superseded_time IS NULL AND NOT EXISTS (SELECT 1 FROM load_ledger l WHERE l.status = 'committed' "
    "AND l.feed = f.feed AND url_decode(l.path) = url_decode(f.path) "
    "AND l.modification_time = f.modification_time AND l.length = f.length)"
)
EVERY = "TRUE"


def lines_cte(feed: str, versions: str = CURRENT, name: str = "cl") -> str:
    """CTEs ``{name}_v`` (versions), ``{name}_raw`` (raw lines with path) and ``{name}`` (cleaned lines)."""
    return (
        f"{name}_v AS (SELECT file_id, path, modification_time FROM feed_files f "
        f"WHERE feed = '{feed}' AND {versions}), "
        f"{name}_raw AS (SELECT r.*, v.path, v.modification_time FROM {RECORDS[feed]} r JOIN {name}_v v USING (file_id)), "
        f"{name} AS (SELECT file_id, line_number, path, modification_time, {cleaned_select(feed)} FROM {name}_raw)"
    )


def _union_feeds(template: str) -> str:
    return " UNION ALL ".join(template.format(feed=f, records=RECORDS[f]) for f in FIELDS)


# ---------------------------------------------------------------------------
# Ledger and batches
# ---------------------------------------------------------------------------

PENDING_FILES_SQL = (
    f"SELECT feed, file_id, path, {utc('modification_time')} AS modification_time, length "
    f"FROM feed_files f WHERE {PENDING}"
)

BATCH_COUNTS_SQL = (
    "WITH p AS (SELECT feed, file_id FROM feed_files f WHERE " + PENDING + "), "
    "n AS (" + _union_feeds("SELECT file_id, count(*) AS n FROM {records} WHERE file_id IN (SELECT file_id FROM p) GROUP BY file_id") + "), "
    "agg AS (SELECT feed, count(*) AS n_files, coalesce(sum(n), 0) AS n_lines FROM p LEFT JOIN n USING (file_id) GROUP BY feed) "
    "SELECT k.feed, CAST(coalesce(n_files, 0) AS BIGINT) AS n_files, CAST(coalesce(n_lines, 0) AS BIGINT) AS n_lines, "
    "coalesce(n_lines, 0) = 0 AS is_empty FROM (VALUES ('Position'), ('Transaction')) k(feed) LEFT JOIN agg USING (feed)"
)


def _all_null_columns(feed: str) -> str:
    outs = [out for _, _, out in FIELDS[feed]]
    checks = " UNION ALL ".join(
        f"SELECT '{feed}' AS feed, '{o}' AS column_name FROM cl HAVING count(*) > 0 AND count({_q(o)}) = 0" for o in outs
    )
    return f"WITH {lines_cte(feed, PENDING)} {checks}"


ALL_NULL_COLUMNS_SQL = f"SELECT * FROM ({_all_null_columns('Position')}) UNION ALL SELECT * FROM ({_all_null_columns('Transaction')})"

PREVIEW_POSITIONS_SQL = (
    f"WITH {lines_cte('Position', PENDING)} SELECT path, line_number, provideraccountid, \"asof\", cusip, shares, marketvalue "
    "FROM cl ORDER BY path, line_number LIMIT 20"
)
PREVIEW_TRANSACTIONS_SQL = (
    f"WITH {lines_cte('Transaction', PENDING)} SELECT path, line_number, provideraccountid, tradedate, trantype, shares, netamount "
    "FROM cl ORDER BY path, line_number LIMIT 20"
)


def staging_rows_sql(feed: str, versions: str) -> str:
    """The staging table's rows after a load of the given versions, without the run-time default ``datecreated``."""
    extra = "CAST(NULL AS TIMESTAMP) AS datemodified, CAST(NULL AS VARCHAR) AS sourcemodified"
    if feed == "Transaction":
        extra += ", CAST(NULL AS VARCHAR) AS transubtype"
    outs = ", ".join(_q(o) for _, _, o in FIELDS[feed])
    return f"WITH {lines_cte(feed, versions)} SELECT {outs}, {extra} FROM cl"


def history_rows_sql(feed: str) -> str:
    outs = ", ".join(_q(o) for _, _, o in FIELDS[feed])
    return f"WITH {lines_cte(feed, EVERY)} SELECT file_id, line_number, {outs} FROM cl"


STREAM_POSITIONS_HISTORY_SQL = history_rows_sql("Position")
STREAM_TRANSACTIONS_HISTORY_SQL = history_rows_sql("Transaction")

STREAM_DELIVERY_COUNTS_SQL = (
    "SELECT feed, CAST(modification_time AT TIME ZONE 'UTC' AS DATE) AS landing_day, count(*) AS n_versions, "
    "CAST(sum(length) AS BIGINT) AS total_bytes FROM feed_files GROUP BY 1, 2"
)

# ---------------------------------------------------------------------------
# Positions
# ---------------------------------------------------------------------------

_KEYED_POSITIONS = (
    "kp AS (SELECT file_id, modification_time, " + tb_sql("provideraccountid") + " AS acct, " + tu_sql("cusip")
    + " AS cusip, \"asof\", shares, marketvalue FROM cl), "
    "kpf AS (SELECT * FROM kp WHERE acct IS NOT NULL AND cusip IS NOT NULL AND \"asof\" IS NOT NULL)"
)


def _latest_sql(versions: str) -> str:
    return (
        f"WITH {lines_cte('Position', versions)}, {_KEYED_POSITIONS}, "
        "pv AS (SELECT acct, cusip, \"asof\", modification_time, file_id, sum(shares) AS shares, "
        "sum(marketvalue) AS marketvalue, count(*) AS n_lines FROM kpf GROUP BY ALL), "
        "ranked AS (SELECT *, row_number() OVER (PARTITION BY acct, cusip ORDER BY \"asof\" DESC, "
        "modification_time DESC, file_id DESC) AS rn FROM pv) "
        "SELECT acct AS provideraccountid, cusip, \"asof\", CAST(shares AS DECIMAL(38,8)) AS shares, "
        "CAST(marketvalue AS DECIMAL(38,8)) AS marketvalue, n_lines, file_id FROM ranked WHERE rn = 1"
    )


LATEST_POSITIONS_SQL = _latest_sql(CURRENT)
UPSERT_LATEST_POSITIONS_SQL = _latest_sql(EVERY)

POSITION_VALIDITY_INTERVALS_SQL = (
    f"WITH {lines_cte('Position')}, {_KEYED_POSITIONS}, "
    "d AS (SELECT acct, cusip, \"asof\", CAST(sum(shares) AS DECIMAL(38,8)) AS shares FROM kpf GROUP BY ALL) "
    "SELECT acct AS provideraccountid, cusip, \"asof\" AS valid_from, "
    "lead(\"asof\") OVER (PARTITION BY acct, cusip ORDER BY \"asof\") AS valid_to, shares FROM d"
)

ACCOUNT_MARKET_VALUE_BY_DAY_SQL = (
    f"WITH {lines_cte('Position')} SELECT {tb_sql('provideraccountid')} AS provideraccountid, \"asof\", "
    f"{tu_sql('basecurrency')} AS basecurrency, CAST(sum(marketvalue) AS DECIMAL(38,8)) AS marketvalue, count(*) AS n_lines "
    f"FROM cl WHERE {tb_sql('provideraccountid')} IS NOT NULL AND \"asof\" IS NOT NULL GROUP BY 1, 2, 3"
)

ASSETCLASS_EXPOSURE_SQL = (
    f"WITH {lines_cte('Position')} SELECT \"asof\", {tu_sql('assetclass')} AS assetclass, "
    "CAST(sum(marketvalue) AS DECIMAL(38,8)) AS marketvalue, count(*) AS n_lines "
    "FROM cl WHERE \"asof\" IS NOT NULL GROUP BY 1, 2"
)

TOP_ACCOUNTS_BY_MARKET_VALUE_SQL = (
    f"WITH {lines_cte('Position')}, t AS (SELECT \"asof\", {tb_sql('provideraccountid')} AS acct, "
    "sum(marketvalue) AS total FROM cl WHERE marketvalue IS NOT NULL AND \"asof\" IS NOT NULL "
    f"AND {tb_sql('provideraccountid')} IS NOT NULL GROUP BY 1, 2), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY \"asof\" ORDER BY total DESC, acct ASC) AS rk FROM t) "
    "SELECT \"asof\", CAST(rk AS INTEGER) AS rank, acct AS provideraccountid, CAST(total AS DECIMAL(38,8)) AS marketvalue "
    "FROM r WHERE rk <= 5"
)

IMPLIED_FX_RATES_SQL = (
    f"WITH {lines_cte('Position')}, g AS (SELECT {tu_sql('localcurrency')} AS localcurrency, \"asof\", "
    "sum(localmarketvalue) AS lmv, sum(marketvalue) AS mv, count(*) AS n_lines FROM cl "
    f"WHERE \"asof\" IS NOT NULL AND marketvalue IS NOT NULL AND localmarketvalue IS NOT NULL "
    f"AND {tu_sql('localcurrency')} IS NOT NULL GROUP BY 1, 2) "
    "SELECT localcurrency, \"asof\", CAST(lmv AS DOUBLE) / CAST(mv AS DOUBLE) AS rate, n_lines FROM g WHERE mv <> 0"
)

AMOUNT_CONSISTENCY_BREAKS_SQL = (
    f"WITH {lines_cte('Position')} SELECT file_id, line_number, "
    "CAST(marketvalue - costbasis - gainloss AS DECIMAL(38,8)) AS difference FROM cl "
    "WHERE marketvalue IS NOT NULL AND costbasis IS NOT NULL AND gainloss IS NOT NULL "
    "AND abs(marketvalue - costbasis - gainloss) > 0.01"
)

POSITION_ROLL_FORWARD_SQL = (
    f"WITH {lines_cte('Position')}, {lines_cte('Transaction', name='ct')}, {_KEYED_POSITIONS}, "
    "d AS (SELECT acct, cusip, \"asof\", sum(shares) AS shares FROM kpf GROUP BY ALL HAVING sum(shares) IS NOT NULL), "
    "p AS (SELECT acct, cusip, lag(\"asof\") OVER w AS d0, \"asof\" AS d1, lag(shares) OVER w AS s0, shares AS s1 "
    "FROM d WINDOW w AS (PARTITION BY acct, cusip ORDER BY \"asof\")), "
    f"t AS (SELECT {tb_sql('provideraccountid')} AS acct, {tu_sql('cusip')} AS cusip, tradedate, shares FROM ct "
    f"WHERE tradedate IS NOT NULL AND upper(trim(trantype)) IN ('BUY', 'SELL', 'TRANSFER IN', 'TRANSFER OUT')) "
    "SELECT p.acct AS provideraccountid, p.cusip, d0 AS asof_from, d1 AS asof_to, "
    "CAST(s1 - s0 AS DECIMAL(38,8)) AS position_change, "
    "CAST(coalesce((SELECT sum(t.shares) FROM t WHERE t.acct = p.acct AND t.cusip = p.cusip "
    "AND t.tradedate > p.d0 AND t.tradedate <= p.d1), 0) AS DECIMAL(38,8)) AS traded, "
    "(s1 - s0) IS DISTINCT FROM coalesce((SELECT sum(t.shares) FROM t WHERE t.acct = p.acct AND t.cusip = p.cusip "
    "AND t.tradedate > p.d0 AND t.tradedate <= p.d1), 0) AS is_break "
    "FROM p WHERE d0 IS NOT NULL"
)

def kind_sql(v: str) -> str:
    """Kind of a trimmed raw value: long, double, string, or NULL when blank."""
    return (
        f"CASE WHEN {v} IS NULL OR {v} = '' THEN NULL "
        f"WHEN regexp_full_match({v}, '[+-]?[0-9]+') AND TRY_CAST({v} AS BIGINT) IS NOT NULL THEN 'long' "
        f"WHEN regexp_full_match({v}, '{_DECIMAL_SHAPE}') AND isfinite(TRY_CAST({v} AS DOUBLE)) THEN 'double' "
        "ELSE 'string' END"
    )

SPLIT_MIXED_TYPES_SQL = (
    "WITH c AS (SELECT r.file_id, r.line_number, proprietary_id AS raw, trim(proprietary_id) AS v "
    "FROM position_records r JOIN feed_files f USING (file_id) WHERE f.feed = 'Position' AND f.superseded_time IS NULL), "
    f"k AS (SELECT *, {kind_sql('v')} AS kind FROM c) "
    "SELECT file_id, line_number, CASE WHEN kind = 'double' THEN CAST(v AS DOUBLE) END AS proprietary_id_double, "
    "CASE WHEN kind = 'long' THEN CAST(v AS BIGINT) END AS proprietary_id_long, "
    "CASE WHEN kind = 'string' THEN raw END AS proprietary_id_string FROM k"
)

# ---------------------------------------------------------------------------
# Parse loss and quality
# ---------------------------------------------------------------------------

_RULE_OF = {feed: {src: rule for src, rule, _ in fields} for feed, fields in FIELDS.items()}


def _lost_sql(feed: str, src: str) -> str:
    return f"({present_sql(_q(src))} AND {RULES[_RULE_OF[feed][src]](_q(src))} IS NULL)"


def _parse_loss_sql(feed: str) -> str:
    raw = f"WITH v AS (SELECT file_id FROM feed_files WHERE feed = '{feed}' AND {CURRENT}), " \
          f"r AS (SELECT * FROM {RECORDS[feed]} WHERE file_id IN (SELECT file_id FROM v)) "
    parts = []
    for src in parsed_fields(feed):
        parts.append(
            f"SELECT '{src}' AS column_name, CAST(count(*) FILTER (WHERE {present_sql(_q(src))}) AS BIGINT) AS n_present, "
            f"CAST(count(*) FILTER (WHERE {present_sql(_q(src))}) - count(*) FILTER (WHERE {_lost_sql(feed, src)}) AS BIGINT) AS n_parsed, "
            f"CAST(count(*) FILTER (WHERE {_lost_sql(feed, src)}) AS BIGINT) AS n_lost FROM r"
        )
    return raw + " UNION ALL ".join(parts)


PARSE_LOSS_POSITIONS_SQL = _parse_loss_sql("Position")
PARSE_LOSS_TRANSACTIONS_SQL = _parse_loss_sql("Transaction")


def _quarantine_sql(feed: str) -> str:
    flags = ", ".join(f"CASE WHEN {_lost_sql(feed, src)} THEN '{src}' END" for src in parsed_fields(feed))
    return (
        f"WITH v AS (SELECT file_id FROM feed_files WHERE feed = '{feed}' AND {CURRENT}), "
        f"b AS (SELECT file_id, line_number, list_filter([{flags}], lambda x: x IS NOT NULL) AS bad "
        f"FROM {RECORDS[feed]} WHERE file_id IN (SELECT file_id FROM v)) "
        "SELECT file_id, line_number, bad AS bad_fields, CAST(len(bad) AS INTEGER) AS n_bad FROM b WHERE len(bad) > 0"
    )


QUARANTINE_POSITIONS_SQL = _quarantine_sql("Position")
QUARANTINE_TRANSACTIONS_SQL = _quarantine_sql("Transaction")

_FILE_PROVIDER = "TRY_CAST(NULLIF(regexp_extract(path, 'PRV([0-9]+)_(POS|TRN)_[0-9]{8}', 1), '') AS INTEGER)"
_FILE_DATE = (
    "TRY_CAST(strptime(NULLIF(regexp_extract(path, 'PRV[0-9]+_(POS|TRN)_([0-9]{8})', 2), ''), '%Y%m%d') AS DATE)"
)


def _scorecard_part(feed: str) -> str:
    fields = parsed_fields(feed)
    present = " + ".join(f"CAST({present_sql(_q(s))} AS INTEGER)" for s in fields)
    lost = " + ".join(f"CAST({_lost_sql(feed, s)} AS INTEGER)" for s in fields)
    return (
        f"SELECT '{feed}' AS feed, {_FILE_PROVIDER} AS providerid, ({present}) AS present, ({lost}) AS lost "
        f"FROM {RECORDS[feed]} r JOIN feed_files f USING (file_id) WHERE f.feed = '{feed}' AND f.superseded_time IS NULL"
    )


PROVIDER_QUALITY_SCORECARD_SQL = (
    f"WITH x AS ({_scorecard_part('Position')} UNION ALL {_scorecard_part('Transaction')}) "
    "SELECT feed, providerid, count(*) AS n_lines, CAST(sum(present) AS BIGINT) AS n_present, "
    "CAST(sum(lost) AS BIGINT) AS n_lost, count(*) FILTER (WHERE lost > 0) AS n_bad_lines, "
    "CASE WHEN sum(present) > 0 THEN CAST(sum(lost) AS DOUBLE) / sum(present) END AS lost_share FROM x GROUP BY 1, 2"
)

# ---------------------------------------------------------------------------
# Transactions
# ---------------------------------------------------------------------------

TRANSACTION_TOTALS_BY_DAY_SQL = (
    f"WITH {lines_cte('Transaction')} SELECT {tb_sql('provideraccountid')} AS provideraccountid, tradedate, "
    f"{tu_sql('trantype')} AS trantype, count(*) AS n_lines, CAST(sum(shares) AS DECIMAL(38,8)) AS shares, "
    "CAST(sum(netamount) AS DECIMAL(38,8)) AS netamount FROM cl "
    f"WHERE {tb_sql('provideraccountid')} IS NOT NULL AND tradedate IS NOT NULL GROUP BY 1, 2, 3"
)

CANCELLATION_PAIRS_SQL = (
    f"WITH {lines_cte('Transaction')}, x AS (SELECT file_id, line_number, {tb_sql('proprietaryid')} AS pid, "
    f"trim(cancelcode) AS cc, {present_sql('cancelcode')} AS is_cancel FROM cl) "
    "SELECT c.file_id, c.line_number, c.pid AS proprietaryid, c.cc AS cancelcode, "
    "(SELECT count(*) FROM x o WHERE NOT o.is_cancel AND o.pid = c.pid) AS n_originals "
    "FROM x c WHERE c.is_cancel AND c.pid IS NOT NULL"
)

ACTIVE_TRANSACTIONS_SQL = (
    f"WITH {lines_cte('Transaction')}, x AS (SELECT file_id, line_number, {tb_sql('proprietaryid')} AS pid, "
    f"{tb_sql('provideraccountid')} AS acct, tradedate, netamount, {present_sql('cancelcode')} AS is_cancel FROM cl) "
    "SELECT file_id, line_number, pid AS proprietaryid, acct AS provideraccountid, tradedate, netamount FROM x "
    "WHERE NOT is_cancel AND (pid IS NULL OR pid NOT IN (SELECT pid FROM x WHERE is_cancel AND pid IS NOT NULL))"
)

SETTLEMENT_LAG_SQL = (
    f"WITH {lines_cte('Transaction')} SELECT providerid, CAST(settledate - tradedate AS INTEGER) AS lag_days, "
    "count(*) AS n_lines FROM cl WHERE tradedate IS NOT NULL AND settledate IS NOT NULL GROUP BY 1, 2"
)

CASH_BY_SETTLEMENT_DATE_SQL = (
    f"WITH {lines_cte('Transaction')} SELECT settledate, {tu_sql('localcurrency')} AS localcurrency, "
    "CAST(sum(localnetamount) AS DECIMAL(38,8)) AS localnetamount, count(*) AS n_lines FROM cl "
    "WHERE settledate IS NOT NULL GROUP BY 1, 2"
)

CANCELLATION_DELAYS_SQL = (
    f"WITH {lines_cte('Transaction')}, x AS (SELECT file_id, line_number, {tb_sql('proprietaryid')} AS pid, providerid, "
    f"modification_time, {present_sql('cancelcode')} AS is_cancel FROM cl), "
    "o AS (SELECT pid, min(modification_time) AS original_landed FROM x WHERE NOT is_cancel AND pid IS NOT NULL "
    "GROUP BY pid) "
    f"SELECT c.file_id, c.line_number, c.pid AS proprietaryid, c.providerid, {utc('o.original_landed')} AS original_landed, "
    f"{utc('c.modification_time')} AS cancel_landed, "
    "CAST(floor((epoch_us(c.modification_time) - epoch_us(o.original_landed)) / 86400000000) AS BIGINT) AS days_after "
    "FROM x c JOIN o ON o.pid = c.pid WHERE c.is_cancel"
)

BACKDATED_TRANSACTIONS_SQL = (
    f"WITH {lines_cte('Transaction')} SELECT file_id, line_number, proprietaryid, tradedate, \"asof\", "
    "CAST(\"asof\" - tradedate AS INTEGER) AS days_back FROM cl "
    "WHERE \"asof\" IS NOT NULL AND tradedate IS NOT NULL AND \"asof\" - tradedate > 30"
)

CONFLICTING_TRANSACTION_VERSIONS_SQL = (
    f"WITH {lines_cte('Transaction', EVERY)}, x AS (SELECT {tb_sql('proprietaryid')} AS pid, netamount, file_id FROM cl "
    f"WHERE NOT {present_sql('cancelcode')} AND {tb_sql('proprietaryid')} IS NOT NULL), "
    "g AS (SELECT pid, count(DISTINCT netamount) + max(CASE WHEN netamount IS NULL THEN 1 ELSE 0 END) AS n_values, "
    "count(*) AS n_lines, list_sort(list_distinct(list(file_id))) AS file_ids FROM x GROUP BY pid) "
    "SELECT pid AS proprietaryid, CAST(n_values AS BIGINT) AS n_values, n_lines, file_ids FROM g WHERE n_values >= 2"
)

MERGE_TRANSACTION_HISTORY_SQL = (
    f"WITH {lines_cte('Transaction', EVERY)}, x AS (SELECT providerid, {tb_sql('provideraccountid')} AS acct, "
    f"{tb_sql('proprietaryid')} AS pid, \"asof\", tradedate, trantype, cancelcode, netamount, file_id, line_number, "
    "modification_time FROM cl), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY providerid, acct, pid ORDER BY modification_time DESC, "
    "file_id DESC, line_number DESC) AS rn FROM x WHERE providerid IS NOT NULL AND acct IS NOT NULL AND pid IS NOT NULL) "
    "SELECT providerid, acct AS provideraccountid, pid AS proprietaryid, \"asof\", tradedate, trantype, cancelcode, "
    "netamount, file_id, line_number FROM r WHERE rn = 1"
)

# ---------------------------------------------------------------------------
# Deliveries and files
# ---------------------------------------------------------------------------

_NAMED = (
    f"nv AS (SELECT *, {_FILE_PROVIDER} AS providerid, {_FILE_DATE} AS business_date, "
    "epoch_us(modification_time) AS mt_us FROM feed_files WHERE superseded_time IS NULL)"
)

LATE_DELIVERIES_SQL = (
    f"WITH {_NAMED} SELECT feed, file_id, providerid, business_date, {utc('modification_time')} AS modification_time, "
    "CAST(floor((mt_us - epoch_us(CAST(business_date AS TIMESTAMP))) / 3600000000) AS BIGINT) AS hours_late FROM nv "
    "WHERE business_date IS NOT NULL AND mt_us - epoch_us(CAST(business_date AS TIMESTAMP)) > 48 * 3600000000"
)

MISSING_DELIVERIES_SQL = (
    f"WITH {_NAMED}, d AS (SELECT DISTINCT feed, providerid, business_date FROM nv "
    "WHERE providerid IS NOT NULL AND business_date IS NOT NULL), "
    "s AS (SELECT feed, providerid, min(business_date) AS a, max(business_date) AS b FROM d GROUP BY 1, 2), "
    "cal AS (SELECT feed, providerid, CAST(unnest(generate_series(CAST(a AS TIMESTAMP), CAST(b AS TIMESTAMP), "
    "INTERVAL 1 DAY)) AS DATE) AS business_date FROM s) "
    "SELECT feed, providerid, business_date FROM cal WHERE isodow(business_date) <= 5 "
    "AND NOT EXISTS (SELECT 1 FROM d WHERE d.feed = cal.feed AND d.providerid = cal.providerid "
    "AND d.business_date = cal.business_date)"
)

PROVIDER_DELIVERY_TIMELINESS_SQL = (
    f"WITH {_NAMED}, h AS (SELECT feed, providerid, (mt_us - epoch_us(CAST(business_date AS TIMESTAMP))) / 3600000000.0 AS hours "
    "FROM nv WHERE providerid IS NOT NULL AND business_date IS NOT NULL) "
    "SELECT feed, providerid, count(*) AS n_files, quantile_cont(hours, 0.5) AS median_hours, max(hours) AS max_hours "
    "FROM h GROUP BY 1, 2"
)


def _control_totals(feed: str, amount: str) -> str:
    return (
        f"SELECT * FROM (WITH {lines_cte(feed)}, t AS (SELECT file_id, count(*) AS n, sum({amount}) AS s, "
        f"count(*) FILTER (WHERE {amount} IS NULL) AS z FROM cl GROUP BY file_id) "
        f"SELECT '{feed}' AS feed, v.file_id, CAST(coalesce(n, 0) AS BIGINT) AS n_lines, "
        "CAST(s AS DECIMAL(38,8)) AS total_amount, CAST(coalesce(z, 0) AS BIGINT) AS n_null_amounts "
        "FROM cl_v v LEFT JOIN t USING (file_id))"
    )


FILE_CONTROL_TOTALS_SQL = f"{_control_totals('Position', 'marketvalue')} UNION ALL {_control_totals('Transaction', 'netamount')}"


def _row_text(alias: str, feed: str) -> str:
    """A line's raw fields as one comparable value (a struct: equal when every field is equal, NULLs included)."""
    cols = [src for src, rule, _ in FIELDS[feed] if rule != "file"] + ["custodian_ref"]
    return "{" + ", ".join(f"'{c}': {alias}.{_q(c)}" for c in cols) + "}"


def _rows_per_file(feed: str) -> str:
    return (
        f"SELECT * FROM (WITH v AS (SELECT feed, file_id, path FROM feed_files WHERE feed = '{feed}' AND {CURRENT}), "
        f"m AS (SELECT file_id, {_row_text('r', feed)} AS line, count(*) AS c FROM {RECORDS[feed]} r "
        "WHERE file_id IN (SELECT file_id FROM v) GROUP BY ALL), "
        "t AS (SELECT file_id, sum(c) AS n, sum(c - 1) AS rep FROM m GROUP BY file_id) "
        "SELECT feed, file_id, path, CAST(coalesce(n, 0) AS BIGINT) AS n_lines, "
        "CAST(coalesce(rep, 0) AS BIGINT) AS n_repeated FROM v LEFT JOIN t USING (file_id))"
    )


ROWS_PER_SOURCE_FILE_SQL = f"{_rows_per_file('Position')} UNION ALL {_rows_per_file('Transaction')}"


def _redelivered(feed: str) -> str:
    return (
        f"SELECT * FROM (WITH v AS (SELECT feed, file_id, path, modification_time FROM feed_files "
        f"WHERE feed = '{feed}' AND {CURRENT}), "
        f"m AS (SELECT file_id, {_row_text('r', feed)} AS line, count(*) AS c FROM {RECORDS[feed]} r "
        "WHERE file_id IN (SELECT file_id FROM v) GROUP BY ALL), "
        "n AS (SELECT v.*, sum(c) AS n FROM v JOIN m USING (file_id) GROUP BY ALL), "
        "shared AS (SELECT a.file_id AS f, b.file_id AS o, sum(least(a.c, b.c)) AS s FROM m a JOIN m b USING (line) GROUP BY ALL) "
        "SELECT f.feed, f.file_id, f.path, arg_min(o.file_id, (o.modification_time, o.file_id)) AS original_file_id "
        "FROM shared JOIN n f ON f.file_id = shared.f JOIN n o ON o.file_id = shared.o "
        "WHERE f.path <> o.path AND (o.modification_time, o.file_id) < (f.modification_time, f.file_id) "
        "AND 10 * s >= 9 * greatest(f.n, o.n) GROUP BY ALL)"
    )


REDELIVERED_FILES_SQL = f"{_redelivered('Position')} UNION ALL {_redelivered('Transaction')}"


def _version_diff(feed: str) -> str:
    return (
        f"SELECT * FROM (WITH v AS (SELECT feed, path, file_id, modification_time FROM feed_files WHERE feed = '{feed}'), "
        "s AS (SELECT *, lag(file_id) OVER (PARTITION BY path ORDER BY modification_time, file_id) AS prev, "
        "count(*) OVER (PARTITION BY path) AS nv FROM v), "
        "p AS (SELECT feed, path, file_id, prev FROM s WHERE nv >= 2 AND prev IS NOT NULL), "
        f"m AS (SELECT file_id, {_row_text('r', feed)} AS line, count(*) AS c FROM {RECORDS[feed]} r GROUP BY ALL), "
        "n AS (SELECT file_id, sum(c) AS n FROM m GROUP BY file_id), "
        "k AS (SELECT p.file_id, sum(least(a.c, b.c)) AS kept FROM p JOIN m a ON a.file_id = p.file_id "
        "JOIN m b ON b.file_id = p.prev AND b.line = a.line GROUP BY p.file_id) "
        "SELECT p.feed, p.path, p.file_id, p.prev AS previous_file_id, "
        "CAST(coalesce(nc.n, 0) - coalesce(k.kept, 0) AS BIGINT) AS lines_added, "
        "CAST(coalesce(np.n, 0) - coalesce(k.kept, 0) AS BIGINT) AS lines_removed, "
        "CAST(coalesce(k.kept, 0) AS BIGINT) AS lines_kept FROM p LEFT JOIN k USING (file_id) "
        "LEFT JOIN n nc ON nc.file_id = p.file_id LEFT JOIN n np ON np.file_id = p.prev)"
    )


FILE_VERSION_DIFF_SQL = f"{_version_diff('Position')} UNION ALL {_version_diff('Transaction')}"

HEADER_LAYOUTS_SQL = (
    "WITH v AS (SELECT * FROM feed_files WHERE superseded_time IS NULL), "
    "n AS (" + _union_feeds("SELECT file_id, count(*) AS n FROM {records} GROUP BY file_id") + ") "
    "SELECT feed, header, count(*) AS n_files, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_lines, "
    f"{utc('min(modification_time)')} AS first_landed, {utc('max(modification_time)')} AS last_landed "
    "FROM v LEFT JOIN n USING (file_id) GROUP BY 1, 2"
)

# ---------------------------------------------------------------------------
# Schemas
# ---------------------------------------------------------------------------

_RECORD_COLUMNS = {
    feed: [src for src, rule, _ in fields if rule != "file"] + ["custodian_ref"] for feed, fields in FIELDS.items()
}


def _profile_sql(versions: str) -> str:
    parts = []
    for feed, cols in _RECORD_COLUMNS.items():
        for c in cols:
            parts.append(
                f"SELECT '{feed}' AS feed, '{c}' AS column_name, kind FROM (SELECT {kind_sql('x')} AS kind "
                f"FROM (SELECT trim({_q(c)}) AS x FROM {RECORDS[feed]} WHERE file_id IN "
                f"(SELECT file_id FROM feed_files WHERE feed = '{feed}' AND {versions})))"
            )
    kinds = " UNION ALL ".join(parts)
    return (
        f"WITH h AS (SELECT feed, column_name, count(*) AS n_files FROM (SELECT feed, file_id, "
        f"unnest(list_distinct(string_split(header, ','))) AS column_name FROM feed_files WHERE {versions}) GROUP BY 1, 2), "
        f"k AS (SELECT feed, column_name, count(*) FILTER (WHERE kind = 'long') AS n_long, "
        "count(*) FILTER (WHERE kind = 'double') AS n_double, count(*) FILTER (WHERE kind = 'string') AS n_string "
        f"FROM ({kinds}) GROUP BY 1, 2), "
        "j AS (SELECT h.feed, h.column_name, n_files, coalesce(n_long, 0) AS n_long, coalesce(n_double, 0) AS n_double, "
        "coalesce(n_string, 0) AS n_string FROM h LEFT JOIN k USING (feed, column_name)) "
        "SELECT feed, column_name, n_files, n_long + n_double + n_string AS n_values, n_long, n_double, n_string, "
        "CASE WHEN n_string > 0 THEN 'string' WHEN n_double > 0 THEN 'double' WHEN n_long > 0 THEN 'long' END "
        "AS inferred_type FROM j"
    )


DISCOVER_SCHEMA_SQL = _profile_sql(CURRENT)

_CUTOFF = "TIMESTAMPTZ '2023-07-01 00:00:00+00'"
SCHEMA_DRIFT_SQL = (
    f"WITH o AS ({_profile_sql(CURRENT + ' AND modification_time < ' + _CUTOFF)}), "
    f"n AS ({_profile_sql(CURRENT + ' AND modification_time >= ' + _CUTOFF)}) "
    "SELECT coalesce(o.feed, n.feed) AS feed, coalesce(o.column_name, n.column_name) AS column_name, "
    "o.inferred_type AS old_type, n.inferred_type AS new_type, "
    "CASE WHEN o.feed IS NULL THEN 'added' WHEN n.feed IS NULL THEN 'deprecated' "
    "WHEN o.inferred_type IS DISTINCT FROM n.inferred_type THEN 'changed' ELSE 'unchanged' END AS status "
    "FROM o FULL OUTER JOIN n ON o.feed = n.feed AND o.column_name = n.column_name"
)

CRAWL_TARGETS_SQL = (
    "SELECT DISTINCT table_name, ordinal, column_name, CASE lower(data_type) WHEN 'integer' THEN 'int' "
    "WHEN 'character varying' THEN 'string' WHEN 'numeric(38,8)' THEN 'decimal(38,8)' WHEN 'date' THEN 'date' "
    "WHEN 'timestamp without time zone' THEN 'timestamp' END AS spark_type, is_nullable = 'YES' AS nullable, "
    "column_default IS NOT NULL AS has_default FROM target_columns"
)

# ---------------------------------------------------------------------------
# Reference data
# ---------------------------------------------------------------------------

_BOTH_CURRENT = (
    f"{lines_cte('Position')}, {lines_cte('Transaction', name='ct')}, "
    "both_feeds AS (SELECT providerid, provideraccountid, consolidationid, cusip, isin, sedol, ticker, securityname, "
    "\"asof\", 1 AS is_pos FROM cl UNION ALL SELECT providerid, provideraccountid, consolidationid, cusip, isin, sedol, "
    "ticker, securityname, \"asof\", 0 AS is_pos FROM ct)"
)

IDENTIFIER_CONFLICTS_SQL = (
    f"WITH {_BOTH_CURRENT}, x AS (SELECT {tu_sql('cusip')} AS cusip, {tu_sql('isin')} AS isin FROM both_feeds), "
    "g AS (SELECT cusip, count(DISTINCT isin) AS n_isins, list_sort(list(DISTINCT isin)) AS isins, count(*) AS n_lines "
    "FROM x WHERE cusip IS NOT NULL AND isin IS NOT NULL GROUP BY cusip) SELECT * FROM g WHERE n_isins >= 2"
)


def _most_frequent(key: str, value: str, source: str) -> str:
    return (
        f"(SELECT {key}, {value} FROM (SELECT {key}, {value}, row_number() OVER (PARTITION BY {key} "
        f"ORDER BY count(*) DESC, {value} COLLATE \"binary\" ASC) AS rn FROM {source} WHERE {value} IS NOT NULL "
        f"GROUP BY {key}, {value}) WHERE rn = 1)"
    )


DERIVE_SECURITY_MASTER_SQL = (
    f"WITH {_BOTH_CURRENT}, x AS (SELECT {tu_sql('cusip')} AS cusip, {tu_sql('isin')} AS isin, "
    f"{tb_sql('ticker')} AS ticker, securityname FROM both_feeds), xc AS (SELECT * FROM x WHERE cusip IS NOT NULL), "
    "n AS (SELECT cusip, count(*) AS n_lines FROM xc GROUP BY cusip) "
    "SELECT n.cusip, i.isin, t.ticker, s.securityname, n.n_lines FROM n "
    f"LEFT JOIN {_most_frequent('cusip', 'isin', 'xc')} i USING (cusip) "
    f"LEFT JOIN {_most_frequent('cusip', 'ticker', 'xc')} t USING (cusip) "
    f"LEFT JOIN {_most_frequent('cusip', 'securityname', 'xc')} s USING (cusip)"
)

DERIVE_ACCOUNT_DIRECTORY_SQL = (
    f"WITH {_BOTH_CURRENT}, x AS (SELECT {tb_sql('provideraccountid')} AS acct, providerid, "
    f"{tb_sql('consolidationid')} AS cons, \"asof\", is_pos FROM both_feeds), xa AS (SELECT * FROM x WHERE acct IS NOT NULL), "
    "g AS (SELECT acct, min(\"asof\") AS first_asof, max(\"asof\") AS last_asof, "
    "CAST(sum(is_pos) AS BIGINT) AS n_position_lines, CAST(sum(1 - is_pos) AS BIGINT) AS n_transaction_lines, "
    "coalesce(list_sort(list(DISTINCT cons) FILTER (WHERE cons IS NOT NULL)), []) AS consolidationids FROM xa GROUP BY acct), "
    "p AS (SELECT acct, providerid FROM (SELECT acct, providerid, row_number() OVER (PARTITION BY acct "
    "ORDER BY count(*) DESC, providerid ASC) AS rn FROM xa WHERE providerid IS NOT NULL GROUP BY acct, providerid) WHERE rn = 1) "
    "SELECT g.acct AS provideraccountid, p.providerid, CAST(consolidationids AS VARCHAR[]) AS consolidationids, "
    "first_asof, last_asof, n_position_lines, n_transaction_lines FROM g LEFT JOIN p USING (acct)"
)


def _components_sql(edges: str, nodes: str) -> str:
    """Smallest reachable node per node, by recursive label propagation (fine for test-sized graphs)."""
    return (
        f"e AS ({edges}), ud AS (SELECT a, b FROM e UNION SELECT b, a FROM e), "
        f"nodes AS ({nodes} UNION SELECT a FROM ud), "
        "reach(node, r) AS (SELECT node, node FROM nodes UNION SELECT reach.node, ud.b FROM reach JOIN ud ON ud.a = reach.r), "
        "comp AS (SELECT node, min(r) AS component FROM reach GROUP BY node)"
    )


ACCOUNT_CONSOLIDATION_GROUPS_SQL = (
    f"WITH RECURSIVE {_BOTH_CURRENT}, l AS (SELECT DISTINCT {tb_sql('provideraccountid')} AS acct, {tb_sql('consolidationid')} AS cons "
    "FROM both_feeds), lk AS (SELECT * FROM l WHERE acct IS NOT NULL AND cons IS NOT NULL), "
    + _components_sql("SELECT 'A:' || acct AS a, 'C:' || cons AS b FROM lk", "SELECT 'A:' || acct AS node FROM lk")
    + ", acc AS (SELECT substr(node, 3) AS acct, component FROM comp WHERE node LIKE 'A:%'), "
    "grp AS (SELECT component, min(acct) AS group_id, count(*) AS group_size FROM acc GROUP BY component) "
    "SELECT acct AS provideraccountid, group_id, group_size FROM acc JOIN grp USING (component)"
)

SECURITY_IDENTITY_GROUPS_SQL = (
    f"WITH RECURSIVE {_BOTH_CURRENT}, l AS (SELECT DISTINCT 'C:' || {tu_sql('cusip')} AS c, 'I:' || {tu_sql('isin')} AS i, "
    f"'S:' || {tu_sql('sedol')} AS s FROM both_feeds), "
    + _components_sql(
        "SELECT coalesce(c, i, s) AS a, i AS b FROM l WHERE i IS NOT NULL AND coalesce(c, i, s) <> i "
        "UNION SELECT coalesce(c, i, s), s FROM l WHERE s IS NOT NULL AND coalesce(c, i, s) <> s",
        "SELECT c AS node FROM l WHERE c IS NOT NULL",
    )
    + ", cu AS (SELECT substr(node, 3) AS cusip, component FROM comp WHERE node LIKE 'C:%'), "
    "grp AS (SELECT component, min(cusip) AS group_id, count(*) AS n_cusips FROM cu GROUP BY component) "
    "SELECT cusip, group_id, n_cusips FROM cu JOIN grp USING (component)"
)

# ---------------------------------------------------------------------------
# Field parsers and mapping
# ---------------------------------------------------------------------------


def _parsed_long_sql(rules: tuple[str, ...], out_type: str) -> str:
    parts = []
    for feed, fields in FIELDS.items():
        for src, rule, _ in fields:
            if rule in rules:
                parts.append(
                    f"SELECT '{feed}' AS feed, file_id, line_number, '{src}' AS column_name, {_q(src)} AS raw_value, "
                    f"CAST({RULES[rule](_q(src))} AS {out_type}) AS parsed FROM {RECORDS[feed]} "
                    f"WHERE file_id IN (SELECT file_id FROM feed_files WHERE feed = '{feed}' AND {CURRENT})"
                )
    return " UNION ALL ".join(parts)


PARSE_DATES_SQL = _parsed_long_sql(("date",), "DATE")
PARSE_TIMESTAMPS_SQL = _parsed_long_sql(("minute",), "TIMESTAMP")
PARSE_AMOUNTS_SQL = _parsed_long_sql(("amount",), "DECIMAL(38,8)")

CAST_IDENTIFIERS_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, file_id, line_number, providerid AS providerid_raw, {int_sql('providerid')} AS providerid, "
    f"{_q(pid)} AS proprietaryid FROM {RECORDS[feed]} "
    f"WHERE file_id IN (SELECT file_id FROM feed_files WHERE feed = '{feed}' AND {CURRENT})"
    for feed, pid in (("Position", "proprietary_id"), ("Transaction", "proprietaryid"))
)

APPLY_MAPPING_SQL = (
    f"WITH {lines_cte('Position')} SELECT file_id, line_number, "
    + ", ".join(_q(o) for _, _, o in POSITION_FIELDS) + " FROM cl"
)

SOURCE_FILE_LINEAGE_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, r.file_id, r.line_number, url_decode(f.path) AS sourcefilename "
    f"FROM {RECORDS[feed]} r JOIN feed_files f USING (file_id) WHERE f.feed = '{feed}' AND f.{CURRENT}"
    for feed in FIELDS
)

# ---------------------------------------------------------------------------
# Audits, history of what was known, statements and share lots
# ---------------------------------------------------------------------------

LOAD_COVERAGE_AUDIT_SQL = (
    "WITH l AS (SELECT feed, url_decode(path) AS path, modification_time, length, count(DISTINCT run_id) AS n FROM load_ledger "
    "WHERE status = 'committed' GROUP BY ALL), "
    "v AS (SELECT file_id, feed, url_decode(path) AS path, modification_time, length, superseded_time IS NULL AS cur FROM feed_files) "
    f"SELECT file_id, feed, path, {utc('modification_time')} AS modification_time, length, coalesce(n, 0) AS n_loads, "
    "CASE WHEN cur AND n > 0 THEN 'loaded' WHEN cur THEN 'pending' WHEN n > 0 THEN 'stale' ELSE 'missed' END AS status "
    "FROM v LEFT JOIN l USING (feed, path, modification_time, length) UNION ALL "
    f"SELECT NULL, feed, path, {utc('modification_time')}, length, n, 'unknown' FROM l ANTI JOIN v USING (feed, path, modification_time, length)"
)

MARKET_VALUE_AS_KNOWN_SQL = (
    f"WITH {lines_cte('Position', EVERY)}, h AS (SELECT {tb_sql('provideraccountid')} AS acct, \"asof\", {tu_sql('basecurrency')} AS ccy, "
    "marketvalue AS mv, f.modification_time AS a, coalesce(f.superseded_time, 'infinity') AS b FROM cl JOIN feed_files f USING (file_id) "
    f"WHERE {tb_sql('provideraccountid')} IS NOT NULL AND \"asof\" IS NOT NULL), "
    "t AS (SELECT DISTINCT acct, \"asof\", ccy, unnest([a, b]) AS t FROM h), "
    "k AS (SELECT t.*, count(h.a) AS n, sum(mv) AS mv FROM t LEFT JOIN h ON h.acct = t.acct AND h.\"asof\" = t.\"asof\" "
    "AND h.ccy IS NOT DISTINCT FROM t.ccy AND h.a <= t.t AND h.b > t.t GROUP BY ALL), "
    "c AS (SELECT *, lag(t) OVER w IS NULL OR lag(n) OVER w <> n OR lag(mv) OVER w IS DISTINCT FROM mv AS changed FROM k "
    "WINDOW w AS (PARTITION BY acct, \"asof\", ccy ORDER BY t)), "
    "p AS (SELECT *, lead(t) OVER (PARTITION BY acct, \"asof\", ccy ORDER BY t) AS next FROM c WHERE changed) "
    f"SELECT acct AS provideraccountid, \"asof\", ccy AS basecurrency, {utc('t')} AS known_from, "
    f"CASE WHEN isfinite(next) THEN {utc('next')} END AS known_to, CAST(mv AS DECIMAL(38,8)) AS marketvalue, n AS n_lines FROM p WHERE n > 0"
)

MONTH_END_STATEMENTS_SQL = (
    f"WITH {lines_cte('Position')}, g AS ({ACCOUNT_CONSOLIDATION_GROUPS_SQL}), "
    f"h AS (SELECT {tb_sql('provideraccountid')} AS acct, \"asof\", {tu_sql('basecurrency')} AS basecurrency, "
    f"{tu_sql('assetclass')} AS assetclass, marketvalue FROM cl WHERE {tb_sql('provideraccountid')} IS NOT NULL AND \"asof\" IS NOT NULL "
    f"AND file_id NOT IN (SELECT file_id FROM ({REDELIVERED_FILES_SQL}))), "
    "m AS (SELECT last_day(CAST(d AS DATE)) AS month_end FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) r(d)), "
    "r AS (SELECT month_end, acct, max(\"asof\") AS \"asof\" FROM m JOIN h ON h.\"asof\" <= month_end GROUP BY ALL) "
    "SELECT month_end, coalesce(group_id, acct) AS group_id, basecurrency, assetclass, CAST(sum(marketvalue) AS DECIMAL(38,8)) AS marketvalue, "
    "count(DISTINCT acct) AS n_accounts, min(\"asof\") AS oldest_asof FROM r JOIN h USING (acct, \"asof\") "
    "LEFT JOIN g ON g.provideraccountid = acct GROUP BY 1, 2, 3, 4"
)

MATCH_SHARE_LOTS_SQL = (
    f"WITH {lines_cte('Transaction')}, x AS (SELECT *, {tb_sql('proprietaryid')} AS pid, {tb_sql('provideraccountid')} AS acct, {tu_sql('cusip')} AS sec, "
    f"{present_sql('cancelcode')} AS is_cancel FROM cl), "
    "act AS (SELECT *, row_number() OVER (PARTITION BY acct, pid ORDER BY modification_time DESC, file_id DESC, line_number DESC) AS rn FROM x "
    "WHERE NOT is_cancel AND acct IS NOT NULL AND (pid IS NULL OR pid NOT IN (SELECT pid FROM x WHERE is_cancel AND pid IS NOT NULL))), "
    "t AS (SELECT acct, sec, file_id AS f, line_number AS l, tradedate AS d, shares AS s FROM act WHERE (pid IS NULL OR rn = 1) "
    "AND upper(trim(trantype)) IN ('BUY', 'SELL', 'TRANSFER IN', 'TRANSFER OUT') AND sec IS NOT NULL AND tradedate IS NOT NULL AND shares <> 0), "
    "r AS (SELECT *, sum(greatest(s, 0)) OVER w AS up, sum(greatest(-s, 0)) OVER w AS down FROM t WINDOW w AS (PARTITION BY acct, sec ORDER BY d, f, l)), "
    "q AS (SELECT *, down - greatest(0, max(down - up) OVER w) AS drawn FROM r WINDOW w AS (PARTITION BY acct, sec ORDER BY d, f, l)), "
    "z AS (SELECT *, coalesce(lag(drawn) OVER w, 0) AS before FROM q WINDOW w AS (PARTITION BY acct, sec ORDER BY d, f, l)), "
    "m AS (SELECT a.acct, a.sec, a.f AS sf, a.l AS sl, a.d AS sd, b.f AS bf, b.l AS bl, b.d AS bd, least(a.drawn, b.up) - greatest(a.before, b.up - b.s) AS n "
    "FROM z a JOIN z b ON a.acct = b.acct AND a.sec = b.sec AND a.s < 0 AND b.s > 0 AND least(a.drawn, b.up) > greatest(a.before, b.up - b.s) "
    "UNION ALL SELECT acct, sec, f, l, d, NULL, NULL, NULL, -s - (drawn - before) FROM z WHERE s < 0 AND -s > drawn - before) "
    "SELECT acct AS provideraccountid, sec AS cusip, sf AS sold_file_id, sl AS sold_line_number, sd AS sold_on, bf AS bought_file_id, "
    "bl AS bought_line_number, bd AS bought_on, CAST(n AS DECIMAL(38,8)) AS shares FROM m"
)

# ---------------------------------------------------------------------------
# Repaired lines and the source catalog
# ---------------------------------------------------------------------------


def _restated(feed: str, amount: str) -> str:
    amounts = [_q(src) for src, rule, _ in FIELDS[feed] if rule == "amount"]

    def votes(mark: str) -> str:
        return "sum(" + " + ".join(f"coalesce(CAST(regexp_matches(trim({a}), '[{mark}]([0-9][0-9]|[0-9][0-9][0-9][0-9])$') AS INTEGER), 0)" for a in amounts) + ")"

    text = f"replace(trim({_q(amount)}), '.', '')"
    return (
        f"SELECT * FROM (WITH r AS (SELECT * FROM {RECORDS[feed]} WHERE file_id IN (SELECT file_id FROM feed_files WHERE feed = '{feed}' AND {CURRENT})), "
        f"v AS (SELECT file_id FROM r GROUP BY file_id HAVING {votes(',')} > {votes('.')}) "
        f"SELECT '{feed}' AS feed, file_id, line_number, {amount_sql(_q(amount))} AS loaded_amount, "
        f"CASE WHEN len({text}) - len(replace({text}, ',', '')) <= 1 THEN {amount_sql(f'replace({text}, chr(44), chr(46))')} END AS restated_amount "
        "FROM r WHERE file_id IN (SELECT file_id FROM v))"
    )


RESTATE_DECIMAL_COMMA_FILES_SQL = f"{_restated('Position', 'marketvalue')} UNION ALL {_restated('Transaction', 'netamount')}"


def _replayed(feed: str) -> str:
    def fails(src: str) -> str:
        x, rule, again = _q(src), _RULE_OF[feed][src], "TRUE"
        if rule == "amount":
            inside = f"substr(trim({x}), 2, len(trim({x})) - 2)"
            again = f"NOT (trim({x}) LIKE '(%)' AND {amount_sql(inside)} IS NOT NULL)"
        elif rule == "date":
            again = f"TRY_CAST(NULLIF(regexp_extract({x}, '^ *([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})([^0-9]|$)', 1), '') AS DATE) IS NULL"
        return f"CASE WHEN {_lost_sql(feed, src)} AND {again} THEN '{src}' END"

    flags = ", ".join(map(fails, parsed_fields(feed)))
    return (
        f"SELECT '{feed}' AS feed, file_id, line_number, len(bad) = 0 AS replayed, bad AS still_bad FROM ({_quarantine_sql(feed)}) q "
        f"JOIN (SELECT file_id, line_number, list_filter([{flags}], lambda x: x IS NOT NULL) AS bad FROM {RECORDS[feed]}) b USING (file_id, line_number)"
    )


REPLAY_QUARANTINED_LINES_SQL = f"{_replayed('Position')} UNION ALL {_replayed('Transaction')}"

_CRAWLS = [f"TIMESTAMPTZ '{day} 00:00:00+00'" for day in ("2023-07-01", "2024-01-01", "2025-03-01")]
CRAWL_SOURCE_CATALOG_SQL = (
    "WITH f AS (" + " UNION ALL ".join(
        f"SELECT feed, column_name, {t} AS t, inferred_type AS kind FROM ({_profile_sql(f'modification_time <= {t} AND (superseded_time IS NULL OR superseded_time > {t})')})"
        for t in _CRAWLS
    ) + f"), a AS (SELECT feed, column_name, min(t) AS added FROM f GROUP BY ALL), c AS (SELECT unnest([{', '.join(_CRAWLS)}]) AS t), "
    "s AS (SELECT a.*, c.t, f.t IS NOT NULL AS here, (SELECT arg_max(struct_pack(k := p.kind), p.t) FROM f p WHERE p.feed = a.feed "
    "AND p.column_name = a.column_name AND p.t <= c.t).k AS kind FROM a JOIN c ON c.t >= a.added LEFT JOIN f ON f.feed = a.feed AND f.column_name = a.column_name AND f.t = c.t), "
    "d AS (SELECT *, lag(t) OVER w IS NULL OR lag(here) OVER w <> here OR lag(kind) OVER w IS DISTINCT FROM kind AS changed FROM s "
    "WINDOW w AS (PARTITION BY feed, column_name ORDER BY t)) "
    f"SELECT feed, column_name, arg_max(struct_pack(k := kind), t).k AS data_type, CASE WHEN arg_max(here, t) THEN 'active' ELSE 'deprecated' END AS status, "
    f"{utc('min(added)')} AS added_at, {utc('max(t) FILTER (WHERE changed)')} AS changed_at FROM d GROUP BY feed, column_name"
)

# ---------------------------------------------------------------------------
# Returns and completed identifiers
# ---------------------------------------------------------------------------

_NOT_RESENT = f"file_id NOT IN (SELECT file_id FROM ({REDELIVERED_FILES_SQL}))"
ACCOUNT_RETURNS_SQL = (
    f"WITH {lines_cte('Position')}, {lines_cte('Transaction', name='ct')}, "
    f"v AS (SELECT {tb_sql('provideraccountid')} AS acct, {tu_sql('basecurrency')} AS ccy, \"asof\" AS d, sum(marketvalue) AS v FROM cl "
    f"WHERE {_NOT_RESENT} AND {tb_sql('provideraccountid')} IS NOT NULL AND \"asof\" IS NOT NULL GROUP BY 1, 2, 3 HAVING count(marketvalue) > 0), "
    f"x AS (SELECT *, {tb_sql('proprietaryid')} AS pid, {present_sql('cancelcode')} AS is_cancel FROM ct WHERE {_NOT_RESENT}), "
    f"t AS (SELECT {tb_sql('provideraccountid')} AS acct, {tu_sql('basecurrency')} AS ccy, tradedate AS d, -netamount AS moved FROM x WHERE NOT is_cancel "
    "AND (pid IS NULL OR pid NOT IN (SELECT pid FROM x WHERE is_cancel AND pid IS NOT NULL)) AND upper(trim(trantype)) IN ('TRANSFER IN', 'TRANSFER OUT')), "
    "p AS (SELECT acct, ccy, lag(d) OVER w AS d0, d AS d1, lag(v) OVER w AS v0, v AS v1 FROM v WINDOW w AS (PARTITION BY acct, ccy ORDER BY d)), "
    "m AS (SELECT p.acct, p.ccy, d0, d1, v0, v1, coalesce(sum(moved), 0) AS moved, coalesce(sum(CAST(moved AS DOUBLE) * (d1 - t.d) / (d1 - d0)), 0) AS w "
    "FROM p LEFT JOIN t ON t.acct = p.acct AND t.ccy IS NOT DISTINCT FROM p.ccy AND t.d > d0 AND t.d <= d1 WHERE d0 IS NOT NULL GROUP BY ALL), "
    "r AS (SELECT *, CASE WHEN CAST(v0 AS DOUBLE) + w > 0 THEN CAST(v1 - v0 - moved AS DOUBLE) / (CAST(v0 AS DOUBLE) + w) END AS r FROM m) "
    "SELECT acct AS provideraccountid, ccy AS basecurrency, d0 AS asof_from, d1 AS asof_to, CAST(v0 AS DECIMAL(38,8)) AS value_from, "
    "CAST(v1 AS DECIMAL(38,8)) AS value_to, CAST(moved AS DECIMAL(38,8)) AS transferred, r AS period_return, "
    "coalesce(product(1 + r) OVER (PARTITION BY acct, ccy ORDER BY d1), 1) AS growth FROM r"
)

_COMPLETED = {"isin": tu_sql, "sedol": tu_sql, "ticker": tu_sql, "figi": tu_sql, "securitydescription": tb_sql}
COMPLETE_IDENTIFIERS_SQL = (
    "WITH b AS (" + _union_feeds(
        "SELECT '{feed}' AS feed, file_id, line_number, cusip, " + ", ".join(_COMPLETED) + " FROM {records} "
        f"WHERE file_id IN (SELECT file_id FROM feed_files WHERE {CURRENT})"
    ) + f"), l AS (SELECT *, {tu_sql('cusip')} AS sec FROM b WHERE {tu_sql('cusip')} IS NOT NULL), "
    "k AS (SELECT sec, " + ", ".join(f"CASE WHEN count(DISTINCT {norm(c)}) = 1 THEN min({norm(c)}) END AS k_{c}" for c, norm in _COMPLETED.items()) + " FROM l GROUP BY sec) "
    "SELECT feed, file_id, line_number, " + ", ".join(f"CASE WHEN {tb_sql(c)} IS NULL THEN k_{c} ELSE {c} END AS {c}" for c in _COMPLETED)
    + ", list_filter([" + ", ".join(f"CASE WHEN {tb_sql(c)} IS NULL AND k_{c} IS NOT NULL THEN '{c}' END" for c in sorted(_COMPLETED)) + "], lambda x: x IS NOT NULL) AS filled "
    "FROM l JOIN k USING (sec) WHERE " + " OR ".join(f"{tb_sql(c)} IS NULL" for c in _COMPLETED)
)

PRICE_CHALLENGES_SQL = (
    f"WITH {lines_cte('Position')}, {lines_cte('Transaction', name='ct')}, l AS (" + " UNION ALL ".join(
        f"SELECT '{feed}' AS feed, file_id, line_number, {tu_sql('cusip')} AS sec, {tu_sql('basecurrency')} AS ccy, \"asof\" AS d, price, "
        f"CAST(regexp_extract(path, 'PRV([0-9]+)_', 1) AS INTEGER) AS prov FROM {name}" for feed, name in (("Position", "cl"), ("Transaction", "ct"))
    ) + "), g AS (SELECT * FROM l WHERE sec IS NOT NULL AND ccy IS NOT NULL AND d IS NOT NULL AND price > 0), "
    "k AS (SELECT DISTINCT sec, ccy, d, prov FROM g), "
    "m AS (SELECT k.sec, k.ccy, k.d, k.prov, quantile_disc(p.price, 0.5) AS peer_price, count(*) AS n_peers FROM k JOIN g p ON p.sec = k.sec "
    "AND p.ccy = k.ccy AND p.prov <> k.prov AND p.d BETWEEN k.d - 7 AND k.d + 7 GROUP BY ALL HAVING count(*) >= 3) "
    "SELECT feed, file_id, line_number, price, peer_price, n_peers FROM g JOIN m USING (sec, ccy, d, prov) WHERE 10 * abs(price - peer_price) > peer_price"
)

# Jobs whose whole result the SQL above states, by job name.
EXPECTED_SQL = {
    "pending_files": PENDING_FILES_SQL,
    "load_coverage_audit": LOAD_COVERAGE_AUDIT_SQL,
    "market_value_as_known": MARKET_VALUE_AS_KNOWN_SQL,
    "month_end_statements": MONTH_END_STATEMENTS_SQL,
    "match_share_lots": MATCH_SHARE_LOTS_SQL,
    "restate_decimal_comma_files": RESTATE_DECIMAL_COMMA_FILES_SQL,
    "replay_quarantined_lines": REPLAY_QUARANTINED_LINES_SQL,
    "crawl_source_catalog": CRAWL_SOURCE_CATALOG_SQL,
    "account_returns": ACCOUNT_RETURNS_SQL,
    "complete_identifiers": COMPLETE_IDENTIFIERS_SQL,
    "price_challenges": PRICE_CHALLENGES_SQL,
    "batch_counts": BATCH_COUNTS_SQL,
    "all_null_columns": ALL_NULL_COLUMNS_SQL,
    "preview_positions": PREVIEW_POSITIONS_SQL,
    "preview_transactions": PREVIEW_TRANSACTIONS_SQL,
    "latest_positions": LATEST_POSITIONS_SQL,
    "upsert_latest_positions": UPSERT_LATEST_POSITIONS_SQL,
    "position_validity_intervals": POSITION_VALIDITY_INTERVALS_SQL,
    "account_market_value_by_day": ACCOUNT_MARKET_VALUE_BY_DAY_SQL,
    "assetclass_exposure": ASSETCLASS_EXPOSURE_SQL,
    "top_accounts_by_market_value": TOP_ACCOUNTS_BY_MARKET_VALUE_SQL,
    "implied_fx_rates": IMPLIED_FX_RATES_SQL,
    "amount_consistency_breaks": AMOUNT_CONSISTENCY_BREAKS_SQL,
    "position_roll_forward": POSITION_ROLL_FORWARD_SQL,
    "split_mixed_types": SPLIT_MIXED_TYPES_SQL,
    "parse_loss_positions": PARSE_LOSS_POSITIONS_SQL,
    "parse_loss_transactions": PARSE_LOSS_TRANSACTIONS_SQL,
    "quarantine_positions": QUARANTINE_POSITIONS_SQL,
    "quarantine_transactions": QUARANTINE_TRANSACTIONS_SQL,
    "provider_quality_scorecard": PROVIDER_QUALITY_SCORECARD_SQL,
    "transaction_totals_by_day": TRANSACTION_TOTALS_BY_DAY_SQL,
    "cancellation_pairs": CANCELLATION_PAIRS_SQL,
    "active_transactions": ACTIVE_TRANSACTIONS_SQL,
    "settlement_lag": SETTLEMENT_LAG_SQL,
    "cash_by_settlement_date": CASH_BY_SETTLEMENT_DATE_SQL,
    "backdated_transactions": BACKDATED_TRANSACTIONS_SQL,
    "cancellation_delays": CANCELLATION_DELAYS_SQL,
    "conflicting_transaction_versions": CONFLICTING_TRANSACTION_VERSIONS_SQL,
    "merge_transaction_history": MERGE_TRANSACTION_HISTORY_SQL,
    "late_deliveries": LATE_DELIVERIES_SQL,
    "missing_deliveries": MISSING_DELIVERIES_SQL,
    "provider_delivery_timeliness": PROVIDER_DELIVERY_TIMELINESS_SQL,
    "file_control_totals": FILE_CONTROL_TOTALS_SQL,
    "rows_per_source_file": ROWS_PER_SOURCE_FILE_SQL,
    "redelivered_files": REDELIVERED_FILES_SQL,
    "file_version_diff": FILE_VERSION_DIFF_SQL,
    "header_layouts": HEADER_LAYOUTS_SQL,
    "discover_schema": DISCOVER_SCHEMA_SQL,
    "schema_drift": SCHEMA_DRIFT_SQL,
    "crawl_targets": CRAWL_TARGETS_SQL,
    "identifier_conflicts": IDENTIFIER_CONFLICTS_SQL,
    "derive_security_master": DERIVE_SECURITY_MASTER_SQL,
    "derive_account_directory": DERIVE_ACCOUNT_DIRECTORY_SQL,
    "account_consolidation_groups": ACCOUNT_CONSOLIDATION_GROUPS_SQL,
    "security_identity_groups": SECURITY_IDENTITY_GROUPS_SQL,
    "stream_positions_history": STREAM_POSITIONS_HISTORY_SQL,
    "stream_transactions_history": STREAM_TRANSACTIONS_HISTORY_SQL,
    "stream_delivery_counts": STREAM_DELIVERY_COUNTS_SQL,
    "parse_dates": PARSE_DATES_SQL,
    "parse_timestamps": PARSE_TIMESTAMPS_SQL,
    "parse_amounts": PARSE_AMOUNTS_SQL,
    "cast_identifiers": CAST_IDENTIFIERS_SQL,
    "apply_mapping": APPLY_MAPPING_SQL,
    "source_file_lineage": SOURCE_FILE_LINEAGE_SQL,
}
