"""Synthetic labelled URLs for bootstrapping a URL filter before real labels are available.

Each hostname combines keywords from its site category with generic words shared by all categories.
"""

import random

from pyspark.sql import DataFrame, SparkSession

from holdfast.runtime import create_small_df

# Maps each category to whether it is blocked and its typical hostname keywords.
SITE_CATEGORIES = {
    "gambling": (
        True,
        "bets betting bingo casino gambling jackpot lottery poker roulette slots",
    ),
    "adult": (True, "adult erotic escort nude porn sex webcam"),
    "pills": (True, "meds pharma pills steroids viagra"),
    "advertising": (True, "ads affiliate banner clicks popup track tracker"),
    "fraud": (True, "giveaway malware payday phishing prize scam spam"),
    "news": (
        False,
        "daily gazette herald journal news post press report times weather",
    ),
    "learning": (
        False,
        "academy books college history library museum school science wiki",
    ),
    "home": (False, "baking family farm flowers garden health kitchen recipe travel"),
    "computing": (False, "cloud code data design docs forum linux manual software"),
    "public": (False, "city council county court hospital parks transport water"),
}
COMMON_WORDS = (
    "best cheap club deals easy free hub live my new online shop top win world".split()
)

_PREFIXES = ("", "", "www.", "m.", "blog.")
_SUFFIXES = (".example.com", ".example.net", ".example.org")
_PATHS = ("/", "/en/", "/de/", "/es/", "/fr/", "/about.html", "/index.html")
_ALLOWED_PER_BLOCKED = 4


def generate_synthetic_urls(
    spark: SparkSession, n_urls: int = 4000, seed: int = 42
) -> DataFrame:
    """Generate ``n_urls`` rows of ``url`` and ``blocked``, about 20% of which are blocked."""
    rng = random.Random(seed)
    categories = list(SITE_CATEGORIES.values())
    weights = [1 if blocked else _ALLOWED_PER_BLOCKED for blocked, _ in categories]
    rows = []
    for blocked, keywords in rng.choices(categories, weights, k=n_urls):
        words = rng.sample(keywords.split(), rng.randint(1, 2))
        words += rng.sample(COMMON_WORDS, rng.randint(0, 2))
        name = rng.choice(("", "", "-")).join(rng.sample(words, len(words)))
        prefix, suffix, path = map(rng.choice, (_PREFIXES, _SUFFIXES, _PATHS))
        rows.append((f"https://{prefix}{name}{suffix}{path}", blocked))
    return create_small_df(spark, rows, "url string, blocked boolean")
