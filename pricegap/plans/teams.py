"""One entity per team, whatever way bookmakers and the prediction market write it."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricegap.plans.gold import WORLD_CUP_WINNER

# Other names of national teams in the feeds' languages and in official use.
OTHER_NAMES = {
    "Bosnia and Herzegovina": ["Bosnia", "Bosnia & Herzegovina"],
    "Cape Verde": ["Cabo Verde"],
    "China": ["China PR", "PR China"],
    "Czech Republic": ["Czechia"],
    "DR Congo": ["Congo DR", "Democratic Republic of the Congo"],
    "England": ["Inglaterra"],
    "France": ["Francia"],
    "Germany": ["Deutschland", "Alemania", "Allemagne"],
    "Iran": ["IR Iran"],
    "Ivory Coast": ["Côte d'Ivoire", "Costa de Marfil"],
    "Netherlands": ["Holland", "Nederland"],
    "North Korea": ["Korea DPR"],
    "Republic of Ireland": ["Ireland"],
    "South Korea": ["Korea Republic", "Republic of Korea"],
    "Spain": ["España", "Espagne"],
    "Turkey": ["Türkiye"],
    "United Arab Emirates": ["UAE"],
    "United States": ["USA", "US", "United States of America"],
}

# Latin, Greek and Cyrillic letters that are a base letter with marks, by their canonical decomposition.
_BASES = {chr(c): unicodedata.normalize("NFD", chr(c))[0] for c in [*range(0xC0, 0x530), *range(0x1E00, 0x2000)]
          if unicodedata.decomposition(chr(c)) and unicodedata.normalize("NFD", chr(c))[0].isalpha()}
_BASES |= {"ı": "i", "ς": "σ"}  # these have the capitals of i and σ


def spelling_words(name: Column) -> Column:
    """A name's letters and digits: lower-case words without accents or a leading "the"."""
    plain = F.translate(F.replace(F.lower(name), F.lit("ß"), F.lit("ss")), "".join(_BASES), "".join(_BASES.values()))
    words = F.regexp_replace(F.regexp_replace(plain, r"\p{M}", ""), r"[^\p{L}\p{N}]+", " ")
    return F.regexp_replace(F.trim(words), "^the ", "")


def spelling_key(name: Column) -> Column:
    """The same text for names that differ only in case, accents, blanks, punctuation or a leading "the"."""
    return F.replace(spelling_words(name), F.lit(" "), F.lit(""))


def proposed_teams(names: DataFrame) -> DataFrame:
    """``key`` and ``team`` of spellings that may stand for another one: ``team`` is the key of the full name.

    These are the known other names, and names with shortened words ("N. Macedonia") that fit exactly one
    full name.  Initials are equal in both, which makes the search an equality join."""
    spark = names.sparkSession
    known = spark.createDataFrame([(other, name) for name, others in OTHER_NAMES.items() for other in others],
                                  "other string, name string")
    known = known.select(spelling_key(F.col("other")).alias("key"), spelling_key(F.col("name")).alias("team"))

    words = F.split(spelling_words(F.col("name")), " ")
    initials = F.array_join(F.transform(words, lambda w: F.left(w, F.lit(1))), "")
    split = names.select("key", words.alias("words"), initials.alias("initials"),
                         F.col("name").rlike(r"\p{L}\.").alias("shortened")).distinct()
    full = split.where(~F.col("shortened")).select("initials", F.col("key").alias("team"), F.col("words").alias("full"))
    fits = F.forall(F.zip_with("words", "full", lambda short, long: F.startswith(long, short)), lambda fit: fit)
    short = split.where("shortened").join(full, "initials").where(fits & (F.col("key") != F.col("team"))).groupBy(
        "key").agg(F.count_distinct("team").alias("teams"), F.min("team").alias("team")).where("teams = 1")
    return known.unionByName(short.select("key", "team").join(known, "key", "left_anti"))


def resolve_team_names(quotes: DataFrame, markets: DataFrame, sport: str = WORLD_CUP_WINNER) -> DataFrame:
    """Every spelling of a team in either source, with the entity it stands for.

    Names with one ``spelling_key`` always share an entity.  Those that ``proposed_teams`` brings together do so
    unless a bookmaker has quoted two of them at one moment: then they are different teams, and all of the
    proposed group stay apart.  ``entity`` is a spelling of the team, chosen by text alone, so neither the order
    nor the repetition of rows matters."""
    quoted = quotes.where((F.col("sport_key") == F.lit(sport)) & F.col("outcome_name").isNotNull()).select(
        F.col("outcome_name").alias("name"), "bookmaker", "snapshot_ts")
    traded = markets.where(F.col("world_cup_team").isNotNull()).select(F.col("world_cup_team").alias("name"))
    names = quoted.select("name", F.lit(True).alias("odds")).unionByName(traded.withColumn("odds", F.lit(False)))
    names = names.groupBy("name").agg(F.bool_or("odds").alias("in_odds"), F.bool_or(~F.col("odds")).alias("in_markets"))
    names = names.withColumn("key", spelling_key(F.col("name")))

    grouped = names.join(proposed_teams(names), "key", "left").withColumn("team", F.coalesce("team", "key"))
    # Only names whose group holds several keys can clash, so few quotes take part in the test.
    several = grouped.groupBy("team").agg(F.count_distinct("key").alias("keys")).where("keys > 1").select("team")
    asked = grouped.join(several, "team", "left_semi").select("name", "key", "team")
    clashes = quoted.join(asked, "name").groupBy("bookmaker", "snapshot_ts", "team").agg(
        F.min("key").alias("a"), F.max("key").alias("b")).where("a <> b").select("team").distinct()
    resolved = grouped.join(clashes.withColumn("clash", F.lit(True)), "team", "left").withColumn(
        "team", F.when(F.col("clash"), F.col("key")).otherwise(F.col("team")))

    # A mixed-case spelling reads best.
    best = F.min(F.struct((F.upper("name") == F.col("name")).alias("capitals"), F.trim("name").alias("name")))
    return resolved.select("name", best.over(Window.partitionBy("team"))["name"].alias("entity"), "in_odds", "in_markets")
