"""Esports match analytics on Spark.

Raw game-event logs and master records go in; validated per-game damage and
kill statistics, a player-region table and scouting lookups come out. Every
operator is a DataFrame transformation, so all games of all league folders are
processed by one distributed plan.
"""

LEAGUES = ("vct-challengers", "game-changers", "vct-international")
"""The three league folder aliases of the feed."""

DEFAULT_YEARS = (2024,)
"""Year folders a statistics build reads unless told otherwise."""

EXPECTED_SUMMARY_ROWS = 20
"""Summary rows of a complete game: ten players times two sides."""
