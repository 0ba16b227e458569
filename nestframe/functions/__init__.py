"""Column expressions shared by the jobs: names, normalized keys, terms and hash draws."""

from nestframe.functions.columns import (
    full_name,
    normalized_key,
    term_rank,
    uniform_draw,
)

__all__ = ["full_name", "normalized_key", "term_rank", "uniform_draw"]
