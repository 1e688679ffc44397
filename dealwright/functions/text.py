"""String normalization and formatting expressions."""

from dealwright.functions.sql import literal

# Unicode space separators (category Zs). Excludes tabs and line breaks.
SPACE_SEPARATORS = "".join(
    map(chr, [0x0020, 0x00A0, 0x1680, *range(0x2000, 0x200B), 0x202F, 0x205F, 0x3000])
)

LIST_SEPARATOR = "; "


def trim_spaces(text: str) -> str:
    """Trim leading and trailing Unicode space separators from `text`."""
    return f"btrim({text}, {literal(SPACE_SEPARATORS)})"


def normalize_text(text: str) -> str:
    """Trim and lowercase `text` for matching names and addresses."""
    return f"lower({trim_spaces(text)})"


def format_template(template: str, *values: str, if_null: str | None = None) -> str:
    """Fill each `{}` placeholder in `template` with the next expression, or return `if_null` if any is null."""
    prefix, *segments = template.split("{}")
    parts = [literal(prefix)]
    for value, segment in zip(values, segments, strict=True):
        parts += [f"string({value})", literal(segment)]
    concat_expr = f"concat({', '.join(part for part in parts if part != literal(''))})"
    return (
        concat_expr
        if if_null is None
        else f"coalesce({concat_expr}, {literal(if_null)})"
    )


def join_clauses(*clauses: str) -> str:
    """Concatenate the non-null clauses, separated by commas."""
    return f"concat_ws(', ', {', '.join(clauses)})"


def format_count(n: str, singular: str, plural: str | None = None) -> str:
    """Format a count with its noun, e.g. '1 day' or '3 days'. Pass `plural` for irregular nouns."""
    return format_template(
        "{} {}",
        n,
        f"if(abs({n}) = 1, {literal(singular)}, {literal(plural or singular + 's')})",
    )


def format_dollars(amount: str) -> str:
    """Format an amount as whole dollars with thousands separators, e.g. '$12,500'."""
    return format_template("${}", f"format_number({amount}, 0)")


def join_list(items: str) -> str:
    """Join a string array with `LIST_SEPARATOR`. An empty array yields an empty string."""
    return f"array_join({items}, {literal(LIST_SEPARATOR)})"


def split_list(text: str) -> str:
    """Split a string produced by `join_list` back into an array, dropping empty elements."""
    return f"array_remove(split({text}, {literal(LIST_SEPARATOR)}), '')"
