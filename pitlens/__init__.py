"""pitlens: advantage-play surveillance for blackjack event logs on Apache Spark.

The library turns bet, seat, card, action and outcome events into a
de-duplicated event log, flags players whose betting follows the card count,
groups flagged players into teams, ranks threats, scores the detectors against
known roles and audits recorded play against the rules of the game.

Every operator is a function from DataFrames to a DataFrame, so the same code
runs on batch replays and on Structured Streaming micro-batches.
"""

from pitlens.session import build_session, checkpoint_root

__all__ = ["build_session", "checkpoint_root"]
