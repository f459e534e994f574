"""The two dimensions: game tables and players.

Both are small compared with the event topics (about a thousand tables and
tens of thousands of players), are read whole and are replaced, never
appended, when reloaded.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlens.sinks.versions import replace_tables

TABLE_COLUMNS = ["table_id", "table_min", "table_max", "num_decks", "penetration"]

PLAYER_PROFILE_COLUMNS = [
    "player_id", "role", "team_id", "bankroll", "initial_bankroll", "skill", "counting",
    "kelly_unit", "bet_spread", "entry_tc", "exit_tc", "max_session_loss_pct",
    "max_session_win_pct",
]

# The bet ramp a player without a stored one follows: true count to bet multiplier.
DEFAULT_RAMP = {-2: 1.0, -1: 1.0, 0: 1.0, 1: 2.0, 2: 4.0, 3: 8.0, 4: 12.0, 5: 12.0}


def table_scan(game_tables: DataFrame) -> DataFrame:
    """All tables with limits, decks and penetration; no filter."""
    return game_tables.select(*TABLE_COLUMNS)


def player_scan(players: DataFrame) -> DataFrame:
    """Every player's profile columns, with no activity filter."""
    return players.select(*PLAYER_PROFILE_COLUMNS)


def clean_text(col: F.Column) -> F.Column:
    """Tabs and newlines become one space each; all else is kept."""
    return F.translate(col, "\t\n", "  ")


def parse_bet_ramp(text: F.Column) -> F.Column:
    """JSON object of count to multiplier as ``map<int,double>``.

    Keys are read as integers and values may be numbers or numeric strings;
    entries that are neither are dropped. NULL stays NULL and ``{}`` gives an
    empty map.
    """
    raw = F.from_json(text, "map<string,string>")
    kept = F.map_filter(raw, lambda k, v: k.try_cast("int").isNotNull()
                        & v.try_cast("double").isNotNull())
    keyed = F.transform_keys(kept, lambda k, v: k.cast("int"))
    return F.transform_values(keyed, lambda k, v: v.cast("double"))


def dimension_load(players: DataFrame) -> DataFrame:
    """Players with cleaned names and the bet ramp parsed into a map."""
    cols = []
    for name in players.columns:
        if name in ("player_name", "team_name"):
            cols.append(clean_text(F.col(name)).alias(name))
        elif name == "bet_spread":
            cols.append(parse_bet_ramp(F.col(name)).alias("bet_ramp"))
        else:
            cols.append(F.col(name))
    return players.select(*cols)


def default_ramp() -> F.Column:
    items = []
    for key, value in DEFAULT_RAMP.items():
        items += [F.lit(key), F.lit(value)]
    return F.create_map(*items)


# Column defaults of the stored dimensions, applied when a bulk file omits them.
PLAYER_DEFAULTS = {"skill": "1.00", "counting": "0.00", "kelly_unit": "0.0000",
                   "max_session_loss_pct": "0.50", "max_session_win_pct": "1.00"}
TABLE_DEFAULTS = {"table_min": "25.00", "table_max": "5000.00", "num_decks": "6",
                  "penetration": "0.65"}

PLAYER_TYPES = {
    "player_id": "string", "player_name": "string", "role": "string", "team_id": "string",
    "team_name": "string", "bankroll": "decimal(12,2)", "initial_bankroll": "decimal(12,2)",
    "skill": "decimal(3,2)", "counting": "decimal(3,2)", "kelly_unit": "decimal(5,4)",
    "bet_spread": "string", "entry_tc": "decimal(4,2)", "exit_tc": "decimal(4,2)",
    "max_session_loss_pct": "decimal(3,2)", "max_session_win_pct": "decimal(3,2)",
    "created_at": "timestamp", "updated_at": "timestamp",
}
TABLE_TYPES = {"table_id": "string", "table_min": "decimal(10,2)",
               "table_max": "decimal(10,2)", "num_decks": "int", "penetration": "decimal(3,2)",
               "created_at": "timestamp"}


# The fields of a load file's lines, in order; the stored tables' other columns take defaults.
PLAYER_FIELDS = ["player_id", "role", "team_id", "bankroll", "initial_bankroll", "player_name", "team_name",
                 "skill", "counting", "kelly_unit", "bet_spread", "entry_tc", "exit_tc", "max_session_loss_pct",
                 "max_session_win_pct"]
TABLE_FIELDS = TABLE_COLUMNS


def _unescaped(text: F.Column) -> F.Column:
    """A field's value: ``\\N`` is NULL, ``\\t``, ``\\n`` and ``\\r`` are control characters, ``\\\\`` a backslash."""
    def plain(part: F.Column) -> F.Column:  # a part between escaped backslashes
        for escape, sign in (("\\t", "\t"), ("\\n", "\n"), ("\\r", "\r")):
            part = F.replace(part, F.lit(escape), F.lit(sign))
        return part

    return F.when(text != "\\N", F.array_join(F.transform(F.split(text, r"\\\\"), plain), "\\"))


def read_load_file(spark: SparkSession, path: str, fields: list[str], types: dict[str, str],
                   defaults: dict[str, str], required: tuple[str, ...]) -> DataFrame:
    """Rows of a tab-separated file without header, with all columns of ``types``.

    Reading fails at a line with another number of ``fields``, without a ``required`` value
    or with a value that doesn't fit its type. Columns that the file lacks take their
    default, or NULL.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(F.split("value", "\t").alias("parts"))
    wrong = F.raise_error(F.concat(F.lit(f"expected {len(fields)} fields and got "), F.size("parts").cast("string")))
    parts = lines.select(F.when(F.size("parts") == len(fields), F.col("parts")).otherwise(wrong).alias("parts"))

    def value(name: str) -> F.Column:
        if name not in fields:
            return F.lit(defaults.get(name))
        found = _unescaped(F.col("parts")[fields.index(name)])
        return F.coalesce(found, F.raise_error(F.lit(f"a line has no {name}"))) if name in required else found

    return parts.select(*[value(name).cast(dtype).alias(name) for name, dtype in types.items()])


def load_dimension_files(spark: SparkSession, players_path: str, tables_path: str, store: str,
                         load_time: str | None = None) -> None:
    """Replace both stored dimensions from tab-separated files, or neither.

    ``store`` is a versioned store (see :mod:`pitlens.sinks.versions`) with the tables ``players``
    and ``game_tables``. A bad line in either file fails the load and leaves both as they were.
    Tabs and newlines in names become spaces. Timestamps are ``load_time``, or the time of the load.
    """
    loaded = load_time or datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S+00:00")
    times = {"created_at": loaded, "updated_at": loaded}
    players = read_load_file(spark, players_path, PLAYER_FIELDS, PLAYER_TYPES, PLAYER_DEFAULTS | times,
                             ("player_id", "role", "bankroll", "initial_bankroll"))
    game_tables = read_load_file(spark, tables_path, TABLE_FIELDS, TABLE_TYPES, TABLE_DEFAULTS | times, ("table_id",))
    replace_tables(spark, store, {
        "players": players.withColumns({c: clean_text(F.col(c)) for c in ("player_name", "team_name")}),
        "game_tables": game_tables})
