"""Engagement scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(x: Column, places: int = 2) -> Column:
    """Round half up to ``places`` decimals as ``floor(x * 10^p + 0.5) / 10^p``."""
    scale = float(10 ** places)
    return F.floor(x * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def engagement_score(likes: Column, comments: Column, views: Column,
                     factor: float = 1000.0, cap: float = 100.0) -> Column:
    """(likes + comments) / views * factor, clamped to [0, cap], 2 decimals.

    Zero views score 0.  The daily account insight uses factor 1000 and cap
    100 (10 % engagement is a full score); generated history uses factor 100
    and cap 95.
    """
    ratio = (likes + comments).cast("double") / views.cast("double") * F.lit(float(factor))
    clamped = F.least(F.greatest(ratio, F.lit(0.0)), F.lit(float(cap)))
    return F.when(views == 0, F.lit(0.0)).otherwise(round_half_up(clamped, 2))


def like_score(likes: Column, comments: Column, views: Column) -> Column:
    """Daily account engagement score (factor 1000, cap 100)."""
    return engagement_score(likes, comments, views, 1000.0, 100.0)


def like_score_capped(likes: Column, comments: Column, views: Column) -> Column:
    """Plain engagement percent capped at 95 (factor 100, cap 95)."""
    return engagement_score(likes, comments, views, 100.0, 95.0)
