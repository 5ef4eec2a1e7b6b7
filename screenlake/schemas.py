"""Table schemas and the storage type contract.

Stored money columns are two-decimal decimals of fixed widths: prices
decimal(10,2), trade values decimal(12,2), fees decimal(6,2), RSI decimal(5,2).  External inputs are always read with an explicit schema.
"""

from pyspark.sql import types as T

PRICE = T.DecimalType(10, 2)
TRADE_VALUE = T.DecimalType(12, 2)
FEE = T.DecimalType(6, 2)
RSI_STORED = T.DecimalType(5, 2)

# Raw vendor bars as landed: the vendor's six columns in its order, then extras.
VENDOR_BARS = T.StructType([
    T.StructField("ts", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("dividends", T.DoubleType()),
    T.StructField("stock_splits", T.DoubleType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

# The first six positions of a vendor history file; later columns are ignored.
VENDOR_FILE_LEADING = T.StructType(VENDOR_BARS.fields[:6])

# Stored daily bars.
PRICE_TABLE = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("close_price", PRICE),
    T.StructField("open_price", PRICE),
    T.StructField("high_price", PRICE),
    T.StructField("low_price", PRICE),
    T.StructField("volume", T.LongType()),
    T.StructField("asset_id", T.LongType()),
])

PRICE_COLUMNS = [f.name for f in PRICE_TABLE.fields]
BAR_VALUES = ["close_price", "open_price", "high_price", "low_price", "volume"]

# Staged bars: close comes before open, as the staging table defines them.
STAGED_BARS_TEXT = T.StructType([T.StructField(n, T.StringType()) for n in
                                 ["date", "close_price", "open_price", "high_price",
                                  "low_price", "volume", "ticker"]])

INDICATOR_TABLE = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("sma_5", PRICE),
    T.StructField("sma_10", PRICE),
    T.StructField("rsi", RSI_STORED),
    T.StructField("asset_id", T.LongType()),
])

INDICATOR_COLUMNS = [f.name for f in INDICATOR_TABLE.fields]

# Indicator snapshot file: date, sma_5, sma_10, rsi, ticker, plus an optional trailing asset_id.
SNAPSHOT_FILE_COLUMNS = ["date", "sma_5", "sma_10", "rsi", "ticker", "asset_id"]
SNAPSHOT_FILE_TEXT = T.StructType([T.StructField(n, T.StringType()) for n in SNAPSHOT_FILE_COLUMNS])

# Broker export: 19 positional columns; these are the names we give them.
BROKER_EXPORT_COLUMNS = [
    "trade_date", "trade_time", "product", "isin", "exchange", "venue", "quantity",
    "price", "price_currency", "local_value", "local_currency", "value", "value_currency",
    "fx_rate", "fee", "fee_currency", "total", "total_currency", "order_id",
]
BROKER_EXPORT_TEXT = T.StructType([T.StructField(n, T.StringType()) for n in BROKER_EXPORT_COLUMNS])

TRADE_TABLE = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("time", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", PRICE),
    T.StructField("value", TRADE_VALUE),
    T.StructField("fee", FEE),
    T.StructField("asset_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
])

TRADE_COLUMNS = [f.name for f in TRADE_TABLE.fields]

WATCHLIST_FILE = T.StructType([T.StructField("tickers", T.ArrayType(T.StringType()))])
