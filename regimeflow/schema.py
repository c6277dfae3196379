"""Fixed vocabularies and thresholds shared by the analyses."""

# The five sentiment regimes of the fear/greed index, from most fearful to
# most greedy. Labels are matched exactly: case and white space matter.
REGIMES = ["Extreme Fear", "Fear", "Neutral", "Greed", "Extreme Greed"]

# Full English weekday names, Monday first.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# The four trade directions that the long/short analysis counts.
OPEN_LONG, CLOSE_LONG = "Open Long", "Close Long"
OPEN_SHORT, CLOSE_SHORT = "Open Short", "Close Short"

# Strategies named by the exit trade's side and the day's regime, in report
# order: (label, side, regimes).
STRATEGIES = [
    ("Contrarian Buy (Buy in Fear)", "BUY", ["Extreme Fear", "Fear"]),
    ("Trend Buy (Buy in Greed)", "BUY", ["Extreme Greed", "Greed"]),
    ("Contrarian Sell (Sell in Greed)", "SELL", ["Extreme Greed", "Greed"]),
    ("Trend Sell (Sell in Fear)", "SELL", ["Extreme Fear", "Fear"]),
]

# Guard added to denominators of ratios (Sharpe proxy, long share, profit
# factor) so that a zero denominator gives a large finite value.
RATIO_GUARD = 1e-9

# Clip range of net PnL for the box-plot and histogram views.
CLIP_LO, CLIP_HI = -500.0, 1000.0

# Significance level of the statistical tests.
ALPHA = 0.05

# Raw table names as delivered.
FEAR_GREED_TABLE = "fear_greed_daily"
TRADE_FILLS_TABLE = "trade_fills"
AMENDMENTS_TABLE = "fill_amendments"
