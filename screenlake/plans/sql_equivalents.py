"""Plain-SQL statements of what the reports compute, for cross-checking on another engine.

Each constant is a DuckDB-dialect query over the warehouse tables registered as
views under their table names.  They state results, not plans: tests run the
Spark report and the statement on the same data and compare the rows.  NaN is
detected from its text form, and money values are cast through their text form
so that both engines round the same shortest decimal text half away from zero.
"""

# One bar per (asset_id, date): the smallest (close, open, high, low, volume).
_BARS = """
bars AS (
  SELECT asset_id, date, close_price, open_price, high_price, low_price, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY asset_id, date
                                 ORDER BY close_price, open_price, high_price, low_price, volume) AS k
    FROM price_history WHERE asset_id IS NOT NULL) WHERE k = 1
)"""


def _series(source: str = "bars", key: str = "asset_id") -> str:
    """RSI(7), SMA(5), SMA(10) per row of ``source`` (key columns, date, close_price), on exact cents."""
    return f"""
d AS (
  SELECT {key}, date, close_price, CAST(round(close_price * 100) AS BIGINT) AS c,
         row_number() OVER w AS rn,
         CAST(round(close_price * 100) AS BIGINT) - lag(CAST(round(close_price * 100) AS BIGINT)) OVER w AS delta
  FROM {source} WINDOW w AS (PARTITION BY {key} ORDER BY date)
), s AS (
  SELECT *,
    CAST(sum(CASE WHEN delta > 0 THEN delta ELSE 0 END) OVER w7 AS BIGINT) AS g,
    CAST(sum(CASE WHEN delta < 0 THEN -delta ELSE 0 END) OVER w7 AS BIGINT) AS l,
    CAST(sum(c) OVER w5 AS BIGINT) AS s5, CAST(sum(c) OVER w10 AS BIGINT) AS s10
  FROM d WINDOW
    w7 AS (PARTITION BY {key} ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
    w5 AS (PARTITION BY {key} ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
    w10 AS (PARTITION BY {key} ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
), series AS (
  SELECT {key}, date, close_price, rn, delta, g, l,
    CASE WHEN rn >= 5 THEN CAST(s5 AS DOUBLE) / 500.0 END AS sma_5,
    CASE WHEN rn >= 10 THEN CAST(s10 AS DOUBLE) / 1000.0 END AS sma_10,
    CASE WHEN rn >= 7 AND g + l > 0 THEN 100.0 * CAST(g AS DOUBLE) / CAST(g + l AS DOUBLE) END AS rsi
  FROM s
)"""


_SNAPSHOT = """
snapshot AS (
  SELECT asset_id, date, sma_5, sma_10, rsi FROM (
    SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY date DESC) AS lastk FROM series)
  WHERE lastk = 1
)"""

_BANDS = """
  CASE WHEN rsi > 70 THEN 'overbought' WHEN rsi < 30 THEN 'oversold' WHEN rsi < 40 THEN 'undervalued' END"""
_TREND = """
  CASE WHEN sma_5 > sma_10 THEN 'bullish' WHEN sma_5 < sma_10 THEN 'bearish' END"""

INDICATOR_SERIES = f"WITH {_BARS}, {_series()} SELECT asset_id, date, close_price, sma_5, sma_10, rsi FROM series"
RSI_PER_BAR = f"WITH {_BARS}, {_series()} SELECT asset_id, date, rsi FROM series"
SMA_PER_BAR = f"WITH {_BARS}, {_series()} SELECT asset_id, date, sma_5, sma_10 FROM series"
PRICE_DELTA_PER_BAR = f"""WITH {_BARS}
SELECT asset_id, date, close_price,
       close_price - lag(close_price) OVER (PARTITION BY asset_id ORDER BY date) AS delta FROM bars"""
AVG_GAIN_LOSS_PER_BAR = f"""WITH {_BARS}, {_series()}
SELECT asset_id, date, CASE WHEN rn >= 7 THEN CAST(g AS DOUBLE) / 700.0 END AS avg_gain,
       CASE WHEN rn >= 7 THEN CAST(l AS DOUBLE) / 700.0 END AS avg_loss FROM series"""
LATEST_INDICATORS = f"WITH {_BARS}, {_series()}, {_SNAPSHOT} SELECT * FROM snapshot"
CALENDAR_LOOKBACK_SNAPSHOT = f"""WITH {_BARS},
recent AS (SELECT * FROM (SELECT *, max(date) OVER (PARTITION BY asset_id) AS latest FROM bars)
           WHERE date >= latest - INTERVAL 9 DAY),
{_series('recent')}, {_SNAPSHOT} SELECT * FROM snapshot"""
LABELLED_SNAPSHOT = f"""WITH {_BARS}, {_series()}, {_SNAPSHOT}
SELECT asset_id, date, sma_5, sma_10, rsi, {_BANDS} AS rsi_band, {_TREND} AS trend FROM snapshot"""


def _screen(condition: str, columns: str) -> str:
    return f"""WITH {_BARS}, {_series()}, {_SNAPSHOT}
SELECT s.asset_id, a.ticker, s.date, {columns} FROM snapshot s LEFT JOIN asset a USING (asset_id)
WHERE {condition}"""


SCREEN_OVERBOUGHT = _screen("rsi > 70", "s.rsi")
SCREEN_OVERSOLD = _screen("rsi < 30", "s.rsi")
SCREEN_UNDERVALUED = _screen("rsi >= 30 AND rsi < 40", "s.rsi")
SCREEN_BULLISH = _screen("sma_5 > sma_10", "s.sma_5, s.sma_10")
SCREEN_BEARISH = _screen("sma_5 < sma_10", "s.sma_5, s.sma_10")

SIGNAL_HISTORY = f"""WITH {_BARS}, {_series()},
labelled AS (SELECT asset_id, date, rsi, sma_5, sma_10, {_BANDS} AS band, {_TREND} AS trend FROM series)
SELECT asset_id, date, band AS signal, rsi, sma_5, sma_10 FROM labelled WHERE band IS NOT NULL
UNION ALL
SELECT asset_id, date, trend AS signal, rsi, sma_5, sma_10 FROM labelled WHERE trend IS NOT NULL"""

SIGNAL_COUNTS_BY_DATE = f"""WITH {_BARS}, {_series()}
SELECT date, count(*) AS n_assets,
  count(*) FILTER (WHERE rsi > 70) AS overbought, count(*) FILTER (WHERE rsi < 30) AS oversold,
  count(*) FILTER (WHERE rsi >= 30 AND rsi < 40) AS undervalued,
  count(*) FILTER (WHERE sma_5 > sma_10) AS bullish, count(*) FILTER (WHERE sma_5 < sma_10) AS bearish
FROM series GROUP BY date"""

LOOKBACK_SLICE = f"""WITH {_BARS}
SELECT asset_id, date, close_price FROM (
  SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY date DESC) AS k FROM bars) WHERE k <= 10"""
ORDERED_BARS = f"""WITH {_BARS}
SELECT asset_id, date, close_price,
       CAST(row_number() OVER (PARTITION BY asset_id ORDER BY date) AS INTEGER) AS row_number FROM bars"""
LATEST_DATE_PER_ASSET = """SELECT asset_id, max(date) AS latest_date FROM price_history
WHERE asset_id IS NOT NULL GROUP BY asset_id"""
STORED_PRICE_SCAN = "SELECT asset_id, date, close_price FROM price_history WHERE asset_id IS NOT NULL"

_ROUNDED_SNAPSHOT = """
rounded AS (
  SELECT date, TRY_CAST(CAST(sma_5 AS VARCHAR) AS DECIMAL(10,2)) AS sma_5,
         TRY_CAST(CAST(sma_10 AS VARCHAR) AS DECIMAL(10,2)) AS sma_10,
         TRY_CAST(CAST(rsi AS VARCHAR) AS DECIMAL(5,2)) AS rsi, asset_id FROM snapshot
)"""
NEW_INDICATORS = f"""WITH {_BARS}, {_series()}, {_SNAPSHOT}, {_ROUNDED_SNAPSHOT}
SELECT * FROM rounded r WHERE NOT EXISTS (
  SELECT 1 FROM indicator_history h WHERE h.asset_id = r.asset_id AND h.date = r.date)"""

INDICATOR_BACKFILL = f"""WITH {_BARS}, {_series()},
rounded AS (
  SELECT date, TRY_CAST(CAST(sma_5 AS VARCHAR) AS DECIMAL(10,2)) AS sma_5,
         TRY_CAST(CAST(sma_10 AS VARCHAR) AS DECIMAL(10,2)) AS sma_10,
         TRY_CAST(CAST(rsi AS VARCHAR) AS DECIMAL(5,2)) AS rsi, asset_id FROM series)
SELECT * FROM rounded r WHERE NOT EXISTS (
  SELECT 1 FROM indicator_history h WHERE h.asset_id = r.asset_id AND h.date = r.date)"""

INDICATOR_HISTORY_MISMATCHES = f"""WITH {_BARS}, {_series()},
rounded AS (
  SELECT asset_id, date, TRY_CAST(CAST(sma_5 AS VARCHAR) AS DECIMAL(10,2)) AS sma_5,
         TRY_CAST(CAST(sma_10 AS VARCHAR) AS DECIMAL(10,2)) AS sma_10,
         TRY_CAST(CAST(rsi AS VARCHAR) AS DECIMAL(5,2)) AS rsi FROM series)
SELECT h.asset_id, h.date, h.sma_5 AS stored_sma_5, h.sma_10 AS stored_sma_10, h.rsi AS stored_rsi,
       r.sma_5, r.sma_10, r.rsi
FROM indicator_history h JOIN rounded r ON h.asset_id = r.asset_id AND h.date = r.date
WHERE h.sma_5 IS DISTINCT FROM r.sma_5 OR h.sma_10 IS DISTINCT FROM r.sma_10 OR h.rsi IS DISTINCT FROM r.rsi"""

# Landed vendor bars ------------------------------------------------------------

NORMALIZE_BARS = """
SELECT TRY_CAST(try_strptime(substr(ts, 1, 10), '%Y-%m-%d') AS DATE) AS date,
       CASE WHEN (lower(CAST(close AS VARCHAR)) LIKE '%nan') THEN NULL ELSE close END AS close_price,
       CASE WHEN (lower(CAST(open AS VARCHAR)) LIKE '%nan') THEN NULL ELSE open END AS open_price,
       CASE WHEN (lower(CAST(high AS VARCHAR)) LIKE '%nan') THEN NULL ELSE high END AS high_price,
       CASE WHEN (lower(CAST(low AS VARCHAR)) LIKE '%nan') THEN NULL ELSE low END AS low_price,
       CASE WHEN (lower(CAST(volume AS VARCHAR)) LIKE '%nan') THEN NULL ELSE volume END AS volume,
       ticker
FROM vendor_bars"""

DROP_INCOMPLETE_ROWS = f"""SELECT * FROM ({NORMALIZE_BARS}) n
WHERE date IS NOT NULL AND close_price IS NOT NULL AND open_price IS NOT NULL AND high_price IS NOT NULL
  AND low_price IS NOT NULL AND volume IS NOT NULL AND ticker IS NOT NULL"""

PERIOD_FILTER_ONE_DAY = f"""WITH n AS ({NORMALIZE_BARS}),
kept AS (SELECT * FROM n WHERE date IS NOT NULL AND date <= DATE '2025-06-30')
SELECT date, close_price, open_price, high_price, low_price, volume, ticker FROM (
  SELECT *, dense_rank() OVER (PARTITION BY ticker ORDER BY date DESC) AS r FROM kept) WHERE r <= 1"""

_CHECKED_BARS = """
checked0 AS (
  SELECT ticker, ts, landed_at,
    TRY_CAST(try_strptime(substr(ts, 1, 10), '%Y-%m-%d') AS DATE) AS date,
    TRY_CAST(CAST(close AS VARCHAR) AS DECIMAL(10,2)) AS c, TRY_CAST(CAST(open AS VARCHAR) AS DECIMAL(10,2)) AS o,
    TRY_CAST(CAST(high AS VARCHAR) AS DECIMAL(10,2)) AS h, TRY_CAST(CAST(low AS VARCHAR) AS DECIMAL(10,2)) AS lo,
    CASE WHEN volume = floor(volume) THEN TRY_CAST(volume AS BIGINT) END AS v,
    close, open, high, low, volume
  FROM vendor_bars
), checked AS (
  SELECT *, CASE
    WHEN date IS NULL OR close IS NULL OR open IS NULL OR high IS NULL OR low IS NULL OR volume IS NULL
         OR (lower(CAST(close AS VARCHAR)) LIKE '%nan') OR (lower(CAST(open AS VARCHAR)) LIKE '%nan') OR (lower(CAST(high AS VARCHAR)) LIKE '%nan') OR (lower(CAST(low AS VARCHAR)) LIKE '%nan') OR (lower(CAST(volume AS VARCHAR)) LIKE '%nan') THEN 'incomplete'
    WHEN c IS NULL OR o IS NULL OR h IS NULL OR lo IS NULL THEN 'price_out_of_range'
    WHEN v IS NULL THEN 'volume_invalid' END AS reason0
  FROM checked0
)"""

CONFORM_TYPES = f"""WITH {_CHECKED_BARS}
SELECT ticker, date,
  CASE WHEN reason0 IS NULL THEN c END AS close_price, CASE WHEN reason0 IS NULL THEN o END AS open_price,
  CASE WHEN reason0 IS NULL THEN h END AS high_price, CASE WHEN reason0 IS NULL THEN lo END AS low_price,
  CASE WHEN reason0 IS NULL THEN v END AS volume, reason0 AS reason
FROM checked"""

PRICE_REJECTS = f"""WITH {_CHECKED_BARS}
SELECT ticker, ts, landed_at,
  coalesce(reason0, CASE WHEN NOT EXISTS (SELECT 1 FROM asset a WHERE a.ticker = checked.ticker)
                         THEN 'unknown_ticker' END) AS reason
FROM checked
WHERE reason0 IS NOT NULL OR NOT EXISTS (SELECT 1 FROM asset a WHERE a.ticker = checked.ticker)"""

RESOLVE_ASSET_BY_TICKER = f"""WITH {_CHECKED_BARS}
SELECT k.ticker, k.date, k.c AS close_price, k.o AS open_price, k.h AS high_price, k.lo AS low_price,
       k.v AS volume, a.asset_id
FROM checked k LEFT JOIN asset a ON a.ticker = k.ticker WHERE k.reason0 IS NULL"""

_ACCEPTED_BARS = f"""{_CHECKED_BARS},
accepted AS (
  SELECT a.asset_id, k.date, k.c AS close_price, k.o AS open_price, k.h AS high_price, k.lo AS low_price,
         k.v AS volume, k.landed_at
  FROM checked k JOIN asset a ON a.ticker = k.ticker WHERE k.reason0 IS NULL
), winners AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY asset_id, date
        ORDER BY landed_at, close_price, open_price, high_price, low_price, volume) AS w FROM accepted)
  WHERE w = 1
)"""

NEW_PRICES = f"""WITH {_ACCEPTED_BARS}
SELECT date, close_price, open_price, high_price, low_price, volume, asset_id FROM winners x
WHERE NOT EXISTS (SELECT 1 FROM price_history p WHERE p.asset_id = x.asset_id AND p.date = x.date)"""

DUPLICATE_BARS = f"""WITH {_ACCEPTED_BARS},
g AS (SELECT asset_id, date, count(*) AS n_rows,
             count(DISTINCT (close_price, open_price, high_price, low_price, volume)) AS n_versions
      FROM accepted GROUP BY asset_id, date)
SELECT g.asset_id, g.date, g.n_rows, g.n_versions, w.close_price AS chosen_close
FROM g JOIN winners w USING (asset_id, date) WHERE g.n_versions > 1"""

IGNORED_PRICE_CORRECTIONS = f"""WITH {_ACCEPTED_BARS},
t AS (SELECT asset_id, date, close_price, open_price, high_price, low_price, volume,
             min(landed_at) AS first_landed_at
      FROM accepted GROUP BY ALL)
SELECT * FROM t
WHERE EXISTS (SELECT 1 FROM price_history p WHERE p.asset_id = t.asset_id AND p.date = t.date)
  AND NOT EXISTS (SELECT 1 FROM price_history p WHERE p.asset_id = t.asset_id AND p.date = t.date
      AND p.close_price = t.close_price AND p.open_price = t.open_price AND p.high_price = t.high_price
      AND p.low_price = t.low_price AND p.volume = t.volume)"""

# Assets and watchlists -----------------------------------------------------------

_POSITIONS = """
positions AS (
  SELECT watchlist_id, ticker, CAST(min(pos) AS INTEGER) AS position FROM (
    SELECT watchlist_id, unnest(tickers) AS ticker, unnest(range(len(tickers))) AS pos FROM watchlist)
  WHERE ticker IS NOT NULL GROUP BY watchlist_id, ticker
)"""

WATCHLIST_PRICES = """
SELECT p.asset_id, a.ticker, p.date, p.close_price
FROM price_history p JOIN asset a ON a.asset_id = p.asset_id
WHERE a.ticker IN (SELECT unnest(tickers) FROM watchlist)"""

MISSING_TICKERS = f"""WITH {_POSITIONS}
SELECT watchlist_id, ticker, position FROM positions x
WHERE NOT EXISTS (SELECT 1 FROM price_history p JOIN asset a ON a.asset_id = p.asset_id WHERE a.ticker = x.ticker)
  AND NOT EXISTS (SELECT 1 FROM vendor_bars v WHERE v.ticker = x.ticker)"""

ASSET_CONFLICTS = """
SELECT 'ticker' AS kind, ticker AS value, list_sort(list(asset_id)) AS asset_ids FROM asset
WHERE ticker IS NOT NULL GROUP BY ticker HAVING count(*) > 1
UNION ALL
SELECT 'isin', isin, list_sort(list(asset_id)) FROM asset WHERE isin IS NOT NULL GROUP BY isin HAVING count(*) > 1"""

_WATCHED = f"""{_POSITIONS},
watched AS (
  SELECT x.watchlist_id, x.position, x.ticker, a.asset_id, s.rsi, s.sma_5, s.sma_10
  FROM positions x JOIN asset a ON a.ticker = x.ticker JOIN snapshot s ON s.asset_id = a.asset_id
)"""

_DIGEST_SELECT = """
SELECT w.watchlist_id, 'Assets to watch for ' || strftime(DATE '2025-06-30', '%B %d, %Y') AS subject,
  coalesce(string_agg('- ' || x.ticker || ': RSI ' || printf('%.1f', x.rsi), chr(10) ORDER BY x.position, x.asset_id)
           FILTER (WHERE x.rsi < 30), 'None') AS oversold,
  coalesce(string_agg('- ' || x.ticker || ': RSI ' || printf('%.1f', x.rsi), chr(10) ORDER BY x.position, x.asset_id)
           FILTER (WHERE x.rsi > 70), 'None') AS overbought,
  coalesce(string_agg(x.ticker, ', ' ORDER BY x.position, x.asset_id) FILTER (WHERE x.sma_5 > x.sma_10), 'None')
    AS bullish,
  coalesce(string_agg(x.ticker, ', ' ORDER BY x.position, x.asset_id) FILTER (WHERE x.sma_5 < x.sma_10), 'None')
    AS bearish
FROM watchlist w LEFT JOIN watched x USING (watchlist_id) GROUP BY w.watchlist_id"""

DAILY_DIGEST = f"WITH {_BARS}, {_series()}, {_SNAPSHOT}, {_WATCHED} {_DIGEST_SELECT}"


def bars_of(prices_sql: str) -> str:
    """A ``bars`` CTE (one bar per asset and date) over any query returning price-table rows."""
    return _BARS.replace("FROM price_history WHERE", f"FROM ({prices_sql}) WHERE")


def snapshot_over(prices_sql: str) -> str:
    """Each asset's latest unrounded indicators over the price rows of ``prices_sql``."""
    return f"WITH {bars_of(prices_sql)}, {_series()}, {_SNAPSHOT} SELECT * FROM snapshot"


def digest_over(prices_sql: str) -> str:
    """The per-watchlist digest (as of 2025-06-30) over the price rows of ``prices_sql``."""
    return f"WITH {bars_of(prices_sql)}, {_series()}, {_SNAPSHOT}, {_WATCHED} {_DIGEST_SELECT}"


WATCHED_SNAPSHOT = f"""WITH {_BARS}, {_series()}, {_SNAPSHOT}
SELECT s.asset_id, a.ticker, s.date, s.sma_5, s.sma_10, s.rsi FROM snapshot s JOIN asset a USING (asset_id)
WHERE a.ticker IN (SELECT unnest(tickers) FROM watchlist)"""

WATCHLIST_POSITIONS = f"WITH {_POSITIONS} SELECT * FROM positions"


def replayed_indicator_rows(run_dates_sql: str) -> str:
    """Indicator rows a replay of daily runs appends, with the run that appends each.

    Run D sees the stored bars plus every winning landed bar that landed before
    D + 1 day (first write wins, so a key's stored bar is its earliest landed
    winner), dated on or before D.  Each asset's rounded snapshot is appended at
    the first run that produces its (asset_id, date), unless the indicator
    history already holds that key.  ``run_dates_sql`` returns one ``run_date``
    column.
    """
    return f"""WITH {_ACCEPTED_BARS},
new_bars AS (
  SELECT x.* FROM winners x
  WHERE NOT EXISTS (SELECT 1 FROM price_history p WHERE p.asset_id = x.asset_id AND p.date = x.date)
), runs AS ({run_dates_sql}),
visible AS (
  SELECT r.run_date, p.asset_id, p.date, p.close_price, p.open_price, p.high_price, p.low_price, p.volume
  FROM runs r JOIN price_history p ON p.date <= r.run_date WHERE p.asset_id IS NOT NULL
  UNION ALL
  SELECT r.run_date, n.asset_id, n.date, n.close_price, n.open_price, n.high_price, n.low_price, n.volume
  FROM runs r JOIN new_bars n ON n.date <= r.run_date AND n.landed_at < r.run_date + INTERVAL 1 DAY
), bars AS (
  SELECT run_date, asset_id, date, close_price FROM (
    SELECT *, row_number() OVER (PARTITION BY run_date, asset_id, date
                                 ORDER BY close_price, open_price, high_price, low_price, volume) AS k FROM visible)
  WHERE k = 1
), {_series("bars", "run_date, asset_id")},
snap AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_date, asset_id ORDER BY date DESC) AS lastk
                 FROM series) WHERE lastk = 1
), rounded AS (
  SELECT run_date, asset_id, date, TRY_CAST(CAST(sma_5 AS VARCHAR) AS DECIMAL(10,2)) AS sma_5,
         TRY_CAST(CAST(sma_10 AS VARCHAR) AS DECIMAL(10,2)) AS sma_10,
         TRY_CAST(CAST(rsi AS VARCHAR) AS DECIMAL(5,2)) AS rsi FROM snap
), fresh AS (
  SELECT *, row_number() OVER (PARTITION BY asset_id, date ORDER BY run_date) AS firstk FROM rounded r
  WHERE NOT EXISTS (SELECT 1 FROM indicator_history h WHERE h.asset_id = r.asset_id AND h.date = r.date)
)
SELECT run_date, asset_id, date, sma_5, sma_10, rsi FROM fresh WHERE firstk = 1"""

# Broker trades ----------------------------------------------------------------------

_PARSED_TRADES = r"""
parsed AS (
  SELECT account_id, order_id, trade_date, trade_time, isin, quantity AS q,
    CASE WHEN regexp_matches(trade_date, '^\d{1,2}-\d{1,2}-\d{4}$')
         THEN TRY_CAST(try_strptime(trade_date, '%d-%m-%Y') AS DATE) END AS date,
    CASE WHEN regexp_matches(trade_time, '^\d{1,2}:\d{2}(:\d{2})?$')
          AND CAST(split_part(trade_time, ':', 1) AS INTEGER) < 24
          AND CAST(split_part(trade_time, ':', 2) AS INTEGER) < 60
          AND coalesce(TRY_CAST(nullif(split_part(trade_time, ':', 3), '') AS INTEGER), 0) < 60
         THEN lpad(split_part(trade_time, ':', 1), 2, '0') || ':' || split_part(trade_time, ':', 2) || ':'
              || coalesce(nullif(split_part(trade_time, ':', 3), ''), '00') END AS time,
    CASE WHEN (lower(CAST(price AS VARCHAR)) LIKE '%nan') THEN NULL ELSE price END AS p,
    CASE WHEN (lower(CAST(value AS VARCHAR)) LIKE '%nan') THEN NULL ELSE value END AS v,
    abs(CASE WHEN (lower(CAST(fee AS VARCHAR)) LIKE '%nan') THEN NULL ELSE fee END) AS f
  FROM broker_export
)"""

NORMALIZE_TRADES = f"""WITH {_PARSED_TRADES}
SELECT account_id, date, time, isin, q AS quantity, p AS price, v AS value, f AS fee FROM parsed"""

RESOLVE_ASSET_BY_ISIN = f"""WITH {_PARSED_TRADES}
SELECT x.account_id, x.date, x.time, x.isin, x.q AS quantity, x.p AS price, x.v AS value, x.f AS fee, a.asset_id
FROM parsed x JOIN asset a ON a.isin = x.isin WHERE a.asset_id IS NOT NULL"""

_CHECKED_TRADES = f"""{_PARSED_TRADES},
rounded AS (
  SELECT *, TRY_CAST(q AS INTEGER) AS quantity, TRY_CAST(CAST(p AS VARCHAR) AS DECIMAL(10,2)) AS price,
         TRY_CAST(CAST(v AS VARCHAR) AS DECIMAL(12,2)) AS value, TRY_CAST(CAST(f AS VARCHAR) AS DECIMAL(6,2)) AS fee
  FROM parsed
), tchecked AS (
  SELECT *, CASE
    WHEN trade_date IS NULL OR trade_time IS NULL OR isin IS NULL OR q IS NULL OR p IS NULL OR v IS NULL
      THEN 'missing_value'
    WHEN f IS NULL THEN 'missing_fee'
    WHEN date IS NULL THEN 'invalid_date'
    WHEN time IS NULL THEN 'invalid_time'
    WHEN quantity IS NULL OR price IS NULL OR value IS NULL OR fee IS NULL OR length(isin) > 12 THEN 'out_of_range'
    WHEN NOT EXISTS (SELECT 1 FROM asset a WHERE a.isin = rounded.isin AND a.asset_id IS NOT NULL)
      THEN 'unknown_isin' END AS reason
  FROM rounded
), accepted_trades AS (
  SELECT t.date, t.time, t.quantity, t.price, t.value, t.fee, a.asset_id, t.account_id
  FROM tchecked t JOIN asset a ON a.isin = t.isin WHERE t.reason IS NULL AND a.asset_id IS NOT NULL
)"""

TRADE_REJECTS = f"""WITH {_CHECKED_TRADES}
SELECT account_id, order_id, trade_date, trade_time, isin, reason FROM tchecked WHERE reason IS NOT NULL"""

NEW_TRADES = f"""WITH {_CHECKED_TRADES}
SELECT * FROM accepted_trades t WHERE NOT EXISTS (
  SELECT 1 FROM booked_trades b WHERE b.account_id = t.account_id AND b.date = t.date AND b.time = t.time
    AND b.quantity = t.quantity AND b.price = t.price AND b.value = t.value AND b.fee = t.fee)"""

NEW_TRADES_BY_ASSET = f"""WITH {_CHECKED_TRADES}
SELECT * FROM accepted_trades t WHERE NOT EXISTS (
  SELECT 1 FROM booked_trades b WHERE b.account_id = t.account_id AND b.asset_id = t.asset_id
    AND b.date = t.date AND b.time = t.time AND b.quantity = t.quantity AND b.price = t.price
    AND b.value = t.value AND b.fee = t.fee)"""


SIGNALS_OF_NEW_BARS = f"""WITH {_ACCEPTED_BARS},
new_bars AS (
  SELECT x.* FROM winners x
  WHERE NOT EXISTS (SELECT 1 FROM price_history p WHERE p.asset_id = x.asset_id AND p.date = x.date)
), stored AS (
  SELECT asset_id, date, close_price FROM (
    SELECT *, row_number() OVER (PARTITION BY asset_id, date
                                 ORDER BY close_price, open_price, high_price, low_price, volume) AS k
    FROM price_history WHERE asset_id IS NOT NULL) WHERE k = 1
), seen AS (
  SELECT b.asset_id AS bar_asset, b.date AS bar_date, s.asset_id, s.date, s.close_price
  FROM new_bars b JOIN stored s ON s.asset_id = b.asset_id AND s.date <= b.date
  UNION ALL
  SELECT b.asset_id, b.date, n.asset_id, n.date, n.close_price
  FROM new_bars b JOIN new_bars n ON n.asset_id = b.asset_id AND n.date <= b.date AND n.landed_at <= b.landed_at
), {_series("seen", "bar_asset, bar_date")},
at_bar AS (SELECT * FROM series WHERE date = bar_date),
labelled AS (SELECT bar_asset AS asset_id, date, rsi, sma_5, sma_10, {_BANDS} AS band, {_TREND} AS trend FROM at_bar)
SELECT asset_id, date, band AS signal, rsi, sma_5, sma_10 FROM labelled WHERE band IS NOT NULL
UNION ALL
SELECT asset_id, date, trend AS signal, rsi, sma_5, sma_10 FROM labelled WHERE trend IS NOT NULL"""

MOMENTUM_RANKING = f"""WITH {_BARS},
past AS (
  SELECT date, asset_id, CAST(close_price AS DOUBLE) AS c, unnest([
    lag(close_price, 21) OVER w, lag(close_price, 63) OVER w, lag(close_price, 126) OVER w]) AS p
  FROM bars WINDOW w AS (PARTITION BY asset_id ORDER BY date)
), scored AS (
  SELECT date, asset_id, round(avg(c / CAST(p AS DOUBLE) - 1), 9) AS score FROM past WHERE p > 0 GROUP BY date, asset_id
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY date ORDER BY score DESC) AS rank, count(*) OVER (PARTITION BY date) AS n_ranked,
    rank() OVER (PARTITION BY date ORDER BY score) AS low_rank
  FROM scored
)
SELECT date, asset_id, score, rank, n_ranked,
  CASE WHEN 10 * rank <= n_ranked AND 10 * low_rank > n_ranked THEN 'buy'
       WHEN 10 * low_rank <= n_ranked AND 10 * rank > n_ranked THEN 'sell' END AS side
FROM ranked"""

WATCHLIST_PERFORMANCE = f"""WITH {_BARS}, {_POSITIONS},
moved AS (
  SELECT asset_id, date, CAST(close_price AS DOUBLE) AS c, CAST(lag(close_price) OVER w AS DOUBLE) AS p
  FROM bars WINDOW w AS (PARTITION BY asset_id ORDER BY date)
)
SELECT watchlist_id, date, count(*) AS n_listings, round(avg(c / p - 1), 12) AS mean_return
FROM positions JOIN asset USING (ticker) JOIN moved USING (asset_id) WHERE p > 0 GROUP BY watchlist_id, date"""

SIGNAL_BACKTEST = f"""WITH {_BARS}, {_series()},
followed AS (
  SELECT CAST(close_price AS DOUBLE) AS c, ['all', {_BANDS}, {_TREND}] AS met, unnest([1, 5, 20]) AS horizon,
    unnest([lead(close_price, 1) OVER w, lead(close_price, 5) OVER w, lead(close_price, 20) OVER w]) AS later
  FROM series WINDOW w AS (PARTITION BY asset_id ORDER BY date)
), seen AS (
  SELECT unnest(met) AS signal, horizon, c, CAST(later AS DOUBLE) AS later FROM followed WHERE c > 0 AND later IS NOT NULL
), every AS (
  SELECT * FROM unnest(['all', 'overbought', 'oversold', 'undervalued', 'bullish', 'bearish']) a(signal), unnest([1, 5, 20]) b(horizon)
)
SELECT signal, horizon, count(c) AS n, count(*) FILTER (WHERE later > c) AS n_up, count(*) FILTER (WHERE later < c) AS n_down,
  round(avg(later / c - 1), 12) AS mean_return
FROM every LEFT JOIN seen USING (signal, horizon) GROUP BY signal, horizon"""

# Staged bars have no landing time, so the smallest values win.
NEW_STAGED_PRICES = NEW_PRICES.replace("ORDER BY landed_at, close_price", "ORDER BY close_price")

NEW_SNAPSHOT_FILE_ROWS = f"""WITH snapshot AS ({WATCHED_SNAPSHOT}),
resolved AS (
  SELECT s.date, CAST(CAST(s.sma_5 AS VARCHAR) AS DECIMAL(10,2)) AS sma_5,
    CAST(CAST(s.sma_10 AS VARCHAR) AS DECIMAL(10,2)) AS sma_10, CAST(CAST(s.rsi AS VARCHAR) AS DECIMAL(5,2)) AS rsi, a.asset_id
  FROM snapshot s JOIN asset a ON a.ticker = s.ticker
), chosen AS (
  SELECT * FROM resolved QUALIFY row_number() OVER (PARTITION BY asset_id, date
    ORDER BY sma_5 NULLS FIRST, sma_10 NULLS FIRST, rsi NULLS FIRST) = 1
)
SELECT * FROM chosen c WHERE NOT EXISTS (SELECT 1 FROM indicator_history h WHERE h.asset_id = c.asset_id AND h.date = c.date)"""

# Accounts ------------------------------------------------------------------------

TRADE_SIGNAL_REVIEW = f"""WITH {_BARS}, {_series()},
known AS (
  SELECT t.*, s.date AS signal_date, s.rsi, CASE WHEN s.rsi < 30 THEN 'buy' WHEN s.rsi > 70 THEN 'sell' ELSE 'none' END AS advice
  FROM booked_trades t ASOF LEFT JOIN series s ON t.asset_id = s.asset_id AND t.date > s.date)
SELECT account_id, asset_id, date, time, quantity, price, signal_date, rsi, advice,
       CASE WHEN advice = 'none' OR quantity = 0 THEN NULL ELSE (advice = 'buy') = (quantity > 0) END AS followed
FROM known"""

PORTFOLIO_MONTH_VALUES = """WITH
ends AS (SELECT max(date) AS day FROM price_history GROUP BY date_trunc('month', date)),
held AS (SELECT account_id, asset_id, day, sum(quantity) AS position FROM booked_trades t JOIN ends ON t.date <= day
         GROUP BY account_id, asset_id, day HAVING sum(quantity) <> 0),
closes AS (SELECT asset_id, date, min(close_price) AS close_price FROM price_history WHERE asset_id IS NOT NULL GROUP BY asset_id, date),
priced AS (SELECT h.*, c.close_price FROM held h ASOF LEFT JOIN closes c ON h.asset_id = c.asset_id AND h.day >= c.date)
SELECT account_id, day AS date, currency, count(*) AS n_held, count(*) FILTER (WHERE close_price IS NULL) AS n_unpriced,
       CAST(coalesce(sum(CAST(position AS DECIMAL(20, 0)) * close_price), 0) AS DECIMAL(38, 2)) AS market_value
FROM priced LEFT JOIN asset USING (asset_id) GROUP BY account_id, day, currency"""

# Compares every product name with every asset's name.
ASSET_MATCH_SUGGESTIONS = r"""WITH
traded AS (SELECT isin, product, count(*) AS n FROM broker_export WHERE isin IS NOT NULL
           AND isin NOT IN (SELECT isin FROM asset WHERE isin IS NOT NULL) GROUP BY isin, product),
products AS (SELECT isin, list_distinct(list_transform(regexp_extract_all(product, '[\p{L}\p{Nd}]+'), lambda x: lower(x))) AS words FROM traded),
named AS (SELECT asset_id, list_distinct(list_transform(regexp_extract_all(name, '[\p{L}\p{Nd}]+'), lambda x: lower(x))) AS words FROM asset),
pairs AS (SELECT isin, asset_id, max(len(list_intersect(p.words, a.words)) / len(list_distinct(list_concat(p.words, a.words)))) AS similarity
          FROM products p, named a WHERE len(p.words) > 0 AND len(a.words) > 0 GROUP BY isin, asset_id)
SELECT isin, asset_id, similarity, (SELECT CAST(sum(n) AS BIGINT) FROM traded t WHERE t.isin = p.isin) AS n_trades
FROM pairs p WHERE similarity >= 0.5 AND similarity = (SELECT max(similarity) FROM pairs q WHERE q.isin = p.isin)"""

# Audits --------------------------------------------------------------------------

# Lays out every asset on every trading day of its exchange.
PRICE_GAPS = f"""WITH {_ACCEPTED_BARS},
exchanges AS (SELECT asset_id, CASE WHEN contains(ticker, '.') THEN split_part(ticker, '.', -1) ELSE '' END AS exchange FROM asset),
held AS (SELECT DISTINCT asset_id, date FROM (SELECT asset_id, date FROM price_history UNION ALL SELECT asset_id, date FROM winners)
         SEMI JOIN asset USING (asset_id)),
days AS (SELECT DISTINCT exchange, date FROM held JOIN exchanges USING (asset_id)),
spans AS (SELECT asset_id, min(date) AS start, count(*) AS n_bars FROM held GROUP BY asset_id),
grid AS (
  SELECT s.asset_id, d.date, s.n_bars, h.date IS NULL AS missing, count(h.date) OVER (PARTITION BY s.asset_id ORDER BY d.date) AS bars_before
  FROM spans s JOIN exchanges USING (asset_id) JOIN days d USING (exchange)
  LEFT JOIN held h ON h.asset_id = s.asset_id AND h.date = d.date WHERE d.date >= s.start)
SELECT asset_id, min(date) AS first_date, max(date) AS last_date, count(*) AS n_days, bars_before = n_bars AS still_missing
FROM grid WHERE missing GROUP BY asset_id, bars_before, n_bars"""

RECONCILE_TRADES = f"""WITH {_CHECKED_TRADES},
exported AS (SELECT account_id, date, time, quantity, price, value, fee, count(*) AS n FROM tchecked
             WHERE reason IS NULL OR reason = 'unknown_isin' GROUP BY ALL),
booked AS (SELECT account_id, date, time, quantity, price, value, fee, count(*) AS n FROM booked_trades GROUP BY ALL),
spans AS (SELECT * FROM (SELECT account_id, min(date) AS first_date FROM exported GROUP BY account_id)
          JOIN (SELECT account_id, max(date) AS last_date FROM booked GROUP BY account_id) USING (account_id)),
counts AS (
  SELECT coalesce(e.account_id, b.account_id) AS account_id, coalesce(e.date, b.date) AS date, coalesce(e.time, b.time) AS time,
         coalesce(e.quantity, b.quantity) AS quantity, coalesce(e.price, b.price) AS price, coalesce(e.value, b.value) AS value,
         coalesce(e.fee, b.fee) AS fee, coalesce(e.n, 0) AS n_exported, coalesce(b.n, 0) AS n_booked
  FROM exported e FULL JOIN booked b ON e.account_id = b.account_id AND e.date = b.date AND e.time = b.time AND e.quantity = b.quantity
    AND e.price = b.price AND e.value = b.value AND e.fee IS NOT DISTINCT FROM b.fee)
SELECT c.* FROM counts c JOIN spans s ON c.account_id = s.account_id AND c.date BETWEEN s.first_date AND s.last_date
WHERE n_exported <> n_booked"""

RESTATED_CLOSES = f"""WITH {_BARS},
reported AS (
  SELECT a.asset_id, TRY_CAST(try_strptime(substr(ts, 1, 10), '%Y-%m-%d') AS DATE) AS date,
         max(CASE WHEN stock_splits > 0 AND lower(CAST(stock_splits AS VARCHAR)) NOT LIKE '%nan' THEN stock_splits END) AS split,
         max(CASE WHEN dividends > 0 AND lower(CAST(dividends AS VARCHAR)) NOT LIKE '%nan' THEN dividends END) AS dividend
  FROM vendor_bars v JOIN asset a ON a.ticker = v.ticker GROUP BY ALL),
actions AS (
  SELECT r.asset_id, r.date, CASE WHEN dividend < close_price THEN 1 - dividend / CAST(close_price AS DOUBLE) ELSE 1 END / coalesce(split, 1) AS own
  FROM reported r ASOF JOIN bars b ON b.asset_id = r.asset_id AND b.date < r.date WHERE split IS NOT NULL OR dividend IS NOT NULL)
SELECT b.asset_id, b.date, b.close_price, coalesce(product(own), 1) AS factor, CAST(b.close_price AS DOUBLE) * coalesce(product(own), 1) AS adjusted_close
FROM bars b LEFT JOIN actions a ON a.asset_id = b.asset_id AND a.date > b.date GROUP BY b.asset_id, b.date, b.close_price"""
