"""Reference SQL (DuckDB dialect) for the queries that plain SQL can state.

Each constant computes one query's result over the input tables registered
as views under their own names (`txn_feed`, `terminal_feed`, ...). They are
written from the rules, independently of the DataFrame code, and the tests
compare the two. The history-based reports have no entry here: their
multi-run semantics are checked against a day-by-day replay instead.
"""

from __future__ import annotations

# Classify inbox file names and keep the batch dates whose three feeds all arrived.
FEED_FILES_CTE = r"""
names AS (
    SELECT file_name FROM txn_feed
    UNION SELECT file_name FROM terminal_feed
    UNION SELECT file_name FROM blacklist_feed
),
split AS (
    SELECT file_name,
           regexp_extract(regexp_replace(file_name, '\.[^.]*$', ''),
                          '^(transactions|terminals|passport_blacklist)_(.{8})$', 1) AS feed,
           regexp_extract(regexp_replace(file_name, '\.[^.]*$', ''),
                          '^(transactions|terminals|passport_blacklist)_(.{8})$', 2) AS digits
    FROM names
),
feed_files AS (
    SELECT file_name, feed, CAST(try_strptime(digits, '%d%m%Y') AS DATE) AS batch_dt
    FROM split
    WHERE feed <> ''
      AND try_strptime(digits, '%d%m%Y') IS NOT NULL
      AND strftime(CAST(try_strptime(digits, '%d%m%Y') AS DATE), '%d%m%Y') = digits
),
discovery AS (
    SELECT batch_dt,
           bool_or(feed = 'transactions') AS has_transactions,
           bool_or(feed = 'terminals') AS has_terminals,
           bool_or(feed = 'passport_blacklist') AS has_blacklist
    FROM feed_files GROUP BY batch_dt
),
complete AS (
    SELECT batch_dt FROM discovery WHERE has_transactions AND has_terminals AND has_blacklist
)
"""

# Lines of the complete dates' transaction files, typed, with the first failing test.
TXN_LINES_CTE = r"""
txn_lines AS (
    SELECT t.*, c.batch_dt,
           CASE WHEN regexp_full_match(t.transaction_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(t.transaction_date, '%Y-%m-%d %H:%M:%S') END AS ts,
           CASE WHEN regexp_full_match(t.amount, '\d+([,.]\d{1,2})?')
                THEN TRY_CAST(replace(t.amount, ',', '.') AS DECIMAL(18, 2)) END AS amt
    FROM txn_feed t
    JOIN complete c
      ON regexp_replace(t.file_name, '\.[^.]*$', '') = 'transactions_' || strftime(c.batch_dt, '%d%m%Y')
),
txn_checked AS (
    SELECT *,
           CASE WHEN transaction_id IS NULL OR transaction_id = '' THEN 'id'
                WHEN ts IS NULL THEN 'date'
                WHEN amt IS NULL THEN 'amount' END AS reason
    FROM txn_lines
),
txn_valid AS (SELECT * FROM txn_checked WHERE reason IS NULL),
txn_fact AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY transaction_id
            ORDER BY batch_dt, ts NULLS FIRST, amt NULLS FIRST, card_num NULLS FIRST,
                     oper_type NULLS FIRST, oper_result NULLS FIRST, terminal NULLS FIRST) AS rn
        FROM txn_valid) WHERE rn = 1
)
"""

# Rows of the complete dates' blacklist files with the entry date read.
BL_ROWS_CTE = r"""
bl_rows AS (
    SELECT b.*, c.batch_dt,
           CASE WHEN b.entry_dt IS NULL THEN NULL
                WHEN regexp_full_match(b.entry_dt, '\d{4}-\d{2}-\d{2}')
                    THEN CAST(try_strptime(b.entry_dt, '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(b.entry_dt, '\d+')
                    THEN DATE '1899-12-30' + CAST(b.entry_dt AS INTEGER) END AS entry_date
    FROM blacklist_feed b
    JOIN complete c
      ON regexp_replace(b.file_name, '\.[^.]*$', '') = 'passport_blacklist_' || strftime(c.batch_dt, '%d%m%Y')
),
bl_valid AS (SELECT * FROM bl_rows WHERE entry_dt IS NULL OR entry_date IS NOT NULL),
bl_first_file AS (SELECT passport_num, min(batch_dt) AS first_dt FROM bl_valid GROUP BY passport_num),
bl_fact AS (
    SELECT f.passport_num, min(v.entry_date) AS entry_dt
    FROM bl_first_file f JOIN bl_valid v ON v.passport_num = f.passport_num AND v.batch_dt = f.first_dt
    GROUP BY f.passport_num
)
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


FEED_DISCOVERY = _with(FEED_FILES_CTE) + """
SELECT batch_dt, has_transactions, has_terminals, has_blacklist,
       has_transactions AND has_terminals AND has_blacklist AS complete
FROM discovery
"""

LOAD_TRANSACTIONS = _with(FEED_FILES_CTE, TXN_LINES_CTE) + """
SELECT transaction_id, ts AS transaction_date, amt AS amount, card_num, oper_type, oper_result, terminal
FROM txn_fact
"""

LOAD_BLACKLIST = _with(FEED_FILES_CTE, BL_ROWS_CTE) + """
SELECT passport_num, entry_dt FROM bl_fact
"""

REJECTED_FEED_ROWS = _with(FEED_FILES_CTE, TXN_LINES_CTE, BL_ROWS_CTE) + """
SELECT file_name, line_no, reason FROM txn_checked WHERE reason IS NOT NULL
UNION ALL
SELECT file_name, row_no AS line_no, 'entry_dt' AS reason
FROM bl_rows WHERE entry_dt IS NOT NULL AND entry_date IS NULL
"""

RESENT_TRANSACTIONS = _with(FEED_FILES_CTE, TXN_LINES_CTE) + """
SELECT transaction_id,
       count(*) AS lines,
       count(DISTINCT file_name) AS files,
       count(DISTINCT concat_ws('|',
             coalesce(CAST(ts AS VARCHAR), '<null>'), coalesce(CAST(amt AS VARCHAR), '<null>'),
             coalesce(card_num, '<null>'), coalesce(oper_type, '<null>'),
             coalesce(oper_result, '<null>'), coalesce(terminal, '<null>'))) > 1 AS conflicting
FROM txn_valid
GROUP BY transaction_id
HAVING count(*) >= 2
"""

LATE_TRANSACTIONS = _with(FEED_FILES_CTE, TXN_LINES_CTE) + """
SELECT batch_dt,
       count(*) AS valid_lines,
       count(*) FILTER (WHERE CAST(ts AS DATE) < batch_dt) AS late_lines,
       CAST(coalesce(max(batch_dt - CAST(ts AS DATE)) FILTER (WHERE CAST(ts AS DATE) < batch_dt), 0) AS INTEGER)
           AS max_lag_days
FROM txn_valid
GROUP BY batch_dt
"""

LOAD_AUDIT = _with(FEED_FILES_CTE, TXN_LINES_CTE) + """
SELECT c.batch_dt,
       (SELECT count(*) FROM txn_checked x WHERE x.batch_dt = c.batch_dt) AS lines,
       (SELECT count(*) FROM txn_checked x WHERE x.batch_dt = c.batch_dt AND x.reason IS NOT NULL) AS rejected,
       (SELECT count(*) FROM txn_fact f WHERE f.batch_dt = c.batch_dt) AS added,
       (SELECT count(*) FROM txn_valid v WHERE v.batch_dt = c.batch_dt)
         - (SELECT count(*) FROM txn_fact f WHERE f.batch_dt = c.batch_dt) AS skipped
FROM complete c
"""

BLACKLIST_DATE_CONFLICTS = _with(FEED_FILES_CTE, BL_ROWS_CTE) + """
SELECT v.passport_num, f.entry_dt AS kept_dt, min(v.entry_date) AS first_seen, max(v.entry_date) AS last_seen,
       count(DISTINCT v.entry_date) AS dates
FROM bl_valid v JOIN bl_fact f ON f.passport_num = v.passport_num
GROUP BY v.passport_num, f.entry_dt
HAVING count(DISTINCT v.entry_date) >= 2
"""


def _source_state(table: str, key: str, cols: str, at: str) -> str:
    return f"""
SELECT {cols} FROM (
    SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY coalesce(update_dt, create_dt) DESC) AS rn
    FROM (SELECT DISTINCT * FROM {table}) j
    WHERE coalesce(update_dt, create_dt) <= TIMESTAMP '{at}'
) WHERE rn = 1 AND NOT removed
"""


ACCOUNT_COLUMNS = "account, valid_to, client, create_dt, update_dt"
CARD_COLUMNS = "card_num, account, create_dt, update_dt"
CLIENT_COLUMNS = (
    "client_id, last_name, first_name, patronymic, date_of_birth, passport_num, passport_valid_to, phone, "
    "create_dt, update_dt"
)

SOURCE_STATE_ACCOUNTS = _source_state("src_accounts", "account", ACCOUNT_COLUMNS, "2026-02-28 00:47:00")
SOURCE_STATE_CARDS = _source_state("src_cards", "card_num", CARD_COLUMNS, "2026-02-28 00:47:00")
SOURCE_STATE_CLIENTS = _source_state("src_clients", "client_id", CLIENT_COLUMNS, "2026-02-28 00:47:00")

CHANGED_SINCE_MARK = (
    "SELECT *, coalesce(update_dt, create_dt) AS high_water FROM ("
    + _source_state("src_clients", "client_id", CLIENT_COLUMNS, "2026-02-15 00:47:00")
    + ") s WHERE coalesce(update_dt, create_dt) > TIMESTAMP '2026-02-14 00:47:00'"
)


def _marks_for(table: str, key: str, name: str) -> str:
    # An image is seen by the first run at or after its change time; of the
    # images first seen by one run only the latest counts, and only if it is
    # not a delete.
    return f"""
SELECT 'BANK' AS schema_name, '{name}' AS table_name,
       coalesce(max(c), TIMESTAMP '1800-01-01 00:00:00') AS max_update_dt
FROM (
    SELECT i.c, i.removed,
           row_number() OVER (PARTITION BY i.{key}, i.run_dt ORDER BY i.c DESC) AS rn
    FROM (
        SELECT j.{key}, j.removed, coalesce(j.update_dt, j.create_dt) AS c,
               (SELECT min(r.batch_dt) FROM complete r
                WHERE CAST(r.batch_dt AS TIMESTAMP) + INTERVAL 1 DAY + INTERVAL 47 MINUTE
                      >= coalesce(j.update_dt, j.create_dt)) AS run_dt
        FROM {table} j
    ) i
    WHERE i.run_dt IS NOT NULL
) x
WHERE rn = 1 AND NOT removed
"""


WATERMARK_TABLE = _with(FEED_FILES_CTE) + (
    _marks_for("src_accounts", "account", "ACCOUNTS")
    + " UNION ALL "
    + _marks_for("src_cards", "card_num", "CARDS")
    + " UNION ALL "
    + _marks_for("src_clients", "client_id", "CLIENTS")
    + """ UNION ALL
SELECT 'XLSX', 'TERMINALS', CAST(max(batch_dt) AS TIMESTAMP) FROM complete
"""
)

# Clients alive at the last run, linked by equal phone or passport; groups are
# everything reachable, named by their smallest client id.
CLIENT_LINK_GROUPS = "WITH RECURSIVE" + _with(FEED_FILES_CTE)[len("WITH"):] + """,
last_run AS (
    SELECT CAST(max(batch_dt) AS TIMESTAMP) + INTERVAL 1 DAY + INTERVAL 47 MINUTE AS t FROM complete
),
alive AS (
    SELECT client_id, phone, passport_num FROM (
        SELECT s.*, row_number() OVER (PARTITION BY client_id ORDER BY coalesce(update_dt, create_dt) DESC) AS rn
        FROM src_clients s, last_run
        WHERE coalesce(update_dt, create_dt) <= last_run.t
    ) WHERE rn = 1 AND NOT removed
),
edges AS (
    SELECT a.client_id AS src, b.client_id AS dst FROM alive a JOIN alive b
      ON (a.phone = b.phone OR a.passport_num = b.passport_num)
),
reach(src, dst) AS (
    SELECT client_id, client_id FROM alive
    UNION
    SELECT r.src, e.dst FROM reach r JOIN edges e ON e.src = r.dst
),
groups AS (SELECT src AS client_id, min(dst) AS group_id FROM reach GROUP BY src)
SELECT client_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups
"""


def all_queries() -> dict[str, str]:
    return {
        "feed_discovery": FEED_DISCOVERY,
        "load_transactions": LOAD_TRANSACTIONS,
        "load_blacklist": LOAD_BLACKLIST,
        "rejected_feed_rows": REJECTED_FEED_ROWS,
        "resent_transactions": RESENT_TRANSACTIONS,
        "late_transactions": LATE_TRANSACTIONS,
        "load_audit": LOAD_AUDIT,
        "blacklist_date_conflicts": BLACKLIST_DATE_CONFLICTS,
        "source_state_accounts": SOURCE_STATE_ACCOUNTS,
        "source_state_cards": SOURCE_STATE_CARDS,
        "source_state_clients": SOURCE_STATE_CLIENTS,
        "changed_since_mark": CHANGED_SINCE_MARK,
        "watermark_table": WATERMARK_TABLE,
        "client_link_groups": CLIENT_LINK_GROUPS,
    }
