"""Rows for comparisons that ignore order."""


def rows(df, *cols):
    """Rows as sorted tuples (order-insensitive comparison)."""
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)
