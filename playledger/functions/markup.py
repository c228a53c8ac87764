"""Extract links and account ids from the HTML of member lists and profiles.

The patterns use possessive quantifiers to avoid backtracking and deep recursion on long pages.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

# Patterns specific to the community site's markup.
_ACTIVE_CLASS = "online|in-game"
_SHOWCASE_CLASS = "showcase_slot item_showcase_item"
_SCRIPT_ID = '"steamid":"([0-9]+)"'
_SHOWCASE_ID = "[0-9]+/[0-9]+/[0-9]+/([0-9]+)"

_NON_MARKUP_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)(?=[\s>]).*?(?:</\1\s*>|\z))"
)
_TAG_PART = r"""(?>"[^"]*+"|'[^']*+'|[^>"'\s]++|\s)"""
_TAG_REST = rf"{_TAG_PART}*+>"
_DIV = r"(?i:div)(?=[\s>])"
_ANCHOR = r"(?i:a)(?=[\s>])"


def _attribute_lookahead(attribute: str, value_prefix: str) -> str:
    """Build a lookahead for a start tag attribute. The ``ANY`` placeholder matches one character of its quoted value."""
    quoted = "|".join(
        quote + value_prefix.replace("ANY", f"[^{quote}]") for quote in "\"'"
    )
    return rf"(?={_TAG_PART}*?(?i:{attribute})\s*=\s*(?:{quoted}))"


def _text_before(tag: str) -> str:
    return rf"(?:[^<]++|<(?!{tag}))*+"


def _extract_attribute(tag: Column, name: str) -> Column:
    """Extract an attribute value from a start tag, or return null if the attribute is missing."""
    pattern = rf"""\A{_TAG_PART}*?(?i:{name})\s*=\s*("[^"]*+"|'[^']*+'|[^\s>]++)"""
    return regexp_replace(
        nullif(regexp_extract(tag, pattern, 1), lit("")), r"""\A["']|["']\z""", ""
    )


def _strip_non_markup(page: Column) -> Column:
    """Remove comments, scripts and styles, whose content could be mistaken for markup."""
    return regexp_replace(page, _NON_MARKUP_PATTERN, "")


def _is_within_div(markup: Column) -> Column:
    """Return whether ``markup`` stays inside its enclosing ``div``."""
    slashes = regexp_extract_all(markup, lit(f"<(/?){_DIV}"))
    depth = aggregate(
        slashes,
        lit(0),
        lambda acc, slash: when(slash == "", acc + 1).when(acc > 0, acc - 1),
    )
    return depth.isNotNull()


def active_member_links(page: Column, profile_prefix: str) -> Column:
    """Extract the profile links of online and in-game members from a member list, in page order.

    A member is a ``div`` whose ``onclick`` opens a named profile. Its link is the first one nested three ``div``
    levels deeper. Members without such a link are skipped.
    """
    onclick_pattern = re.escape(f"top.location.href='{profile_prefix}") + r"\w++'"
    member_pattern = f"<{_DIV}{_attribute_lookahead('class', f'ANY*?(?:{_ACTIVE_CLASS})')}{_attribute_lookahead('onclick', f'ANY*?{onclick_pattern}')}"
    child_div_pattern = f"{_text_before(f'/?{_DIV}')}<{_DIV}{_TAG_REST}"
    fragment_pattern = f"{member_pattern}{_TAG_REST}(?=(?:{child_div_pattern}){{3}}({_text_before(_ANCHOR)}<{_ANCHOR}{_TAG_REST}))"
    fragments = F.filter(
        regexp_extract_all(_strip_non_markup(page), lit(fragment_pattern)),
        _is_within_div,
    )
    anchors = transform(
        fragments, lambda fragment: regexp_extract(fragment, f"(?s)<{_ANCHOR}.*", 0)
    )
    links = transform(
        anchors,
        lambda anchor: replace(
            _extract_attribute(anchor, "href"), lit("&amp;"), lit("&")
        ),
    )
    return F.filter(links, lambda link: link.isNotNull())


def script_id(page: Column) -> Column:
    """Return the first account id in a profile page's script data, or null if there is none."""
    return get(regexp_extract_all(page, lit(_SCRIPT_ID)), 0)


def showcase_id(page: Column) -> Column:
    """Return the first owner id among a profile page's showcase items, or null if there is none."""
    slot_lookahead = _attribute_lookahead("class", rf"\s*{_SHOWCASE_CLASS}\s*+(?!ANY)")
    slots = regexp_extract_all(
        _strip_non_markup(page), lit(f"<{_DIV}{slot_lookahead}{_TAG_REST}"), 0
    )
    owner_ids = transform(
        slots,
        lambda slot: regexp_extract(
            _extract_attribute(slot, "data-economy-item"), _SHOWCASE_ID, 1
        ),
    )
    return get(F.filter(owner_ids, lambda owner_id: owner_id != ""), 0)
