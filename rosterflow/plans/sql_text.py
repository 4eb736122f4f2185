"""Building blocks for the DuckDB statements that state query results.

They mirror :mod:`rosterflow.functions.keys` in DuckDB's dialect, whose
regular expressions (RE2) know only ASCII classes, so Unicode whitespace is
listed explicitly.
"""

from __future__ import annotations

# Characters Python's str.strip() removes: ASCII whitespace, the separators
# U+001C..U+001F, U+0085, no-break space, and the Unicode space separators.
WHITESPACE_CLASS = (r"[\t\n\x{000B}\f\r \x{001C}-\x{001F}\x{0085}\x{00A0}\x{1680}"
                    r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def STRIP(x: str) -> str:
    return f"regexp_replace({x}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"


def NORM(x: str) -> str:
    return f"lower({STRIP(x)})"


def EMAIL_OF(x: str) -> str:
    return f"(string_split({x}, ' '))[3]"


def PROGRAM_OF(x: str) -> str:
    return f"split_part({x}, ' ', 1)"


def SESSION_OF(x: str) -> str:
    return (f"(CASE WHEN {x} IS NULL THEN NULL WHEN len(string_split({x}, ' ')) = 1 THEN {x} "
            f"ELSE array_to_string(list_slice(string_split({x}, ' '), -2, -1), ' ') END)")
