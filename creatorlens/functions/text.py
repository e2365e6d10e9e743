"""Text rules: hashtags, caption cleaning, display titles, keyword JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A hashtag: '#' then one or more characters that are neither white space nor '#'.
HASHTAG_PATTERN = r"#([^\s#]+)"

# Title shown for a post whose cleaned caption is empty ("Instagram post").
DEFAULT_POST_TITLE = "Instagram 게시물"
TITLE_MAX_CHARS = 50

# A JSON array of JSON strings (RFC 8259 grammar, JSON white space only).
_JSON_WS = r"[ \t\n\r]*"
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"'
JSON_STRING_ARRAY_PATTERN = (
    rf"^{_JSON_WS}\[{_JSON_WS}(?:{_JSON_STRING}{_JSON_WS}(?:,{_JSON_WS}{_JSON_STRING}{_JSON_WS})*+)?\]"
    rf"{_JSON_WS}$"
)


def hashtags(text: Column) -> Column:
    """Hashtags of a text in order, duplicates kept, without '#'; null text gives []."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(HASHTAG_PATTERN), 1)


# Spelled out, because the meaning of \\b depends on the Java version.
WORD_BOUNDARY = r"(?:(?<=[\p{L}\p{Nd}_])(?![\p{L}\p{Nd}_])|(?<![\p{L}\p{Nd}_])(?=[\p{L}\p{Nd}_]))"


def _quoted(tag: Column) -> Column:
    """A regex matching ``tag`` literally (\\Q..\\E with any \\E inside escaped)."""
    inner = F.replace(tag, F.lit("\\E"), F.lit("\\E\\\\E\\Q"))
    return F.concat(F.lit("\\Q"), inner, F.lit("\\E"))


def strip_hashtags(text: Column, tags: Column) -> Column:
    """Remove '#tag' for each known tag where a word boundary follows, then tidy spaces.

    At a boundary exactly one side is a Unicode letter, digit or underscore.  Tags are matched literally and case-sensitively;
    null tags are skipped.  White space runs become one space, and the
    result is trimmed; a null text gives ''.
    """
    start = F.coalesce(text, F.lit(""))
    folded = F.aggregate(
        F.coalesce(tags, F.array().cast("array<string>")), start,
        lambda acc, t: F.when(t.isNull(), acc).otherwise(
            F.regexp_replace(acc, F.concat(F.lit("#"), _quoted(t), F.lit(WORD_BOUNDARY)), F.lit(""))))
    return F.trim(F.regexp_replace(folded, F.lit(r"\s+"), F.lit(" ")))


def post_title(clean_caption: Column) -> Column:
    """First line of a cleaned caption, trimmed, cut to 50 characters plus '...'."""
    first = F.trim(F.split(F.coalesce(clean_caption, F.lit("")), "\n").getItem(0))
    cut = F.when(F.char_length(first) > TITLE_MAX_CHARS,
                 F.concat(F.substring(first, 1, TITLE_MAX_CHARS), F.lit("..."))).otherwise(first)
    return F.when(first == F.lit(""), F.lit(DEFAULT_POST_TITLE)).otherwise(cut)


def parse_tag_list(tags_json: Column) -> Column:
    """Keyword JSON text as array<string>; null, invalid or non-string arrays give []."""
    valid = tags_json.isNotNull() & tags_json.rlike(JSON_STRING_ARRAY_PATTERN)
    parsed = F.from_json(tags_json, "array<string>")
    return F.when(valid, F.coalesce(parsed, F.array().cast("array<string>"))).otherwise(
        F.array().cast("array<string>"))


def tag_list_json(tags: Column) -> Column:
    """Compact JSON text of a tag list; a null list is written as []."""
    return F.to_json(F.coalesce(tags, F.array().cast("array<string>")))
