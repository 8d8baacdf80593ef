"""Statistics over numeric arrays."""

from __future__ import annotations


def sorted_median(sorted_array: str) -> str:
    """Return the exact median of a sorted array, averaging the middle two for an even length."""
    size = f"size({sorted_array})"
    lower, upper = (
        f"get({sorted_array}, shiftright({n}, 1))" for n in (f"{size} - 1", size)
    )
    return f"(({lower} + {upper}) / 2)"


def array_sum(array: str, element_var: str, term_expr: str) -> str:
    """Sum ``term_expr`` over an array, binding each element to the variable ``element_var``."""
    return f"aggregate({array}, 0D, (so_far, {element_var}) -> so_far + {term_expr})"
