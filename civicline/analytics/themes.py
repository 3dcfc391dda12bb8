"""Classify resolution notes by outcome, since a closed status alone does not imply a fix."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from civicline.functions.rounding import rounded_percent
from civicline.functions.sql import exprs, literal

# Keywords for each outcome. A note is assigned the first theme with a non-negated match, so
# qualified outcomes ("temporary repair") are listed before the more general ones.
THEME_KEYWORDS = {
    "duplicate": (
        *(
            "duplicate",
            "already reported",
            "already holds",
            "earlier report",
            "earlier ticket",
        ),
        "joined to",
    ),
    "passed on": (
        *(
            "referred",
            "forwarded",
            "transferred",
            "passed on",
            "passed to",
            "a matter for",
        ),
        *(
            "jurisdiction",
            "not within",
            "not the right office",
            "not our",
            "another agency",
        ),
    ),
    "no access": (
        *(
            "no access",
            "not gain access",
            "unable to gain",
            "not gain entry",
            "not get in",
        ),
        *("refused entry", "nobody let", "nobody answered", "no one was home"),
    ),
    "place not found": (
        *(
            "not find the spot",
            "not find the address",
            "not find the place",
            "does not exist",
        ),
        *("could not locate", "unable to locate", "insufficient information"),
    ),
    "ended by itself": (
        *(
            "had stopped",
            "no longer",
            "withdrawn",
            "cancelled",
            "were gone",
            "had left",
        ),
    ),
    "nothing found": (
        *(
            "saw nothing",
            "found nothing",
            "no evidence",
            "no violation",
            "no sign",
            "no trace",
        ),
        *("not seen", "could not find", "unfounded"),
    ),
    "order issued": (
        *(
            "written order",
            "summons",
            "citation",
            "penalty notice",
            "issued a violation",
        ),
        "notice of violation",
    ),
    "patched or scheduled": (
        *(
            "stopgap",
            "temporary",
            "temporarily",
            "patched",
            "for the time being",
            "scheduled",
        ),
        "work order",
    ),
    "fixed": (
        *(
            "fixed",
            "repaired",
            "corrected",
            "mended",
            "remedied",
            "removed",
            "restored",
        ),
        *("put right", "put the matter right"),
    ),
}
# Fallback themes for notes with only negated matches, keyed by the theme that was negated.
NEGATED_THEMES = {"fixed": "not fixed", "order issued": "no order issued"}
NO_NOTE = "no note"
OTHER = "other"

# Negation and future-action markers. Their scope extends to the end of the clause.
_NEGATION_PATTERN = (
    r"(?:\b(?:no|not|never|nothing|nobody|neither|cannot|unable|without|yet)|n['’]t)\b"
)
_FUTURE_ACTION_PATTERN = (
    r"\b(?:will|to|must|should|may|only)\s+be\b(?!\s+(?:scheduled|referred|forwarded))"
)
_CLAUSE_END_PATTERN = (
    r"[.,;:!?]|\b(?:but|so|and|until|because|although|however|instead)\b"
)
_NEGATION_SCOPE_PATTERN = rf"(?isU)(?:{_NEGATION_PATTERN}|{_FUTURE_ACTION_PATTERN}).*?(?={_CLAUSE_END_PATTERN}|$)"
# A phrase is also negated if it is the subject of a negated verb: "a summons was not served".
_TRAILING_NEGATION_PATTERN = r"\s+(?:is|was|were|has|had|will|could|can)\s*not\b"


def summarize_resolution_themes(
    staged_df: DataFrame, keywords: Mapping[str, Sequence[str]] = THEME_KEYWORDS
) -> DataFrame:
    """Count closed requests by agency and theme, with the most frequent note for each group.

    Notes are mostly boilerplate, so each distinct note is classified once, in full. The typical
    note for the "other" theme shows which phrases are still missing from `keywords`.
    """
    theme_expr = classify_theme("note", keywords)
    share_expr = rounded_percent("requests", "agency_requests", 1)
    return (
        staged_df.filter("status = 'CLOSED'")
        .groupBy(*exprs("agency", "resolution_description AS note"))
        .agg(*exprs("count(*) AS uses"))
        .groupBy(*exprs("agency", f"{theme_expr} AS theme"))
        .agg(
            *exprs(
                "sum(uses) AS requests", "min(struct(-uses, note)).note AS typical_note"
            )
        )
        .selectExpr("*", "sum(requests) OVER (PARTITION BY agency) AS agency_requests")
        .selectExpr(
            "agency", "theme", "requests", f"{share_expr} AS share_pct", "typical_note"
        )
    )


def classify_theme(
    note: str, keywords: Mapping[str, Sequence[str]] = THEME_KEYWORDS
) -> str:
    """Build a SQL expression that classifies `note` by theme.

    Matches inside a negation scope are ignored, unless the phrase itself contains a negation.
    """
    non_negated_text = (
        f"regexp_replace({note}, {literal(_NEGATION_SCOPE_PATTERN)}, 'not')"
    )
    cases = []
    for theme, phrases in keywords.items():
        negative_phrases = [
            phrase
            for phrase in phrases
            if re.search(_NEGATION_PATTERN, phrase, re.IGNORECASE)
        ]
        affirmative_phrases = [
            phrase for phrase in phrases if phrase not in negative_phrases
        ]
        cases.append(
            (
                f"{_contains_phrase(note, negative_phrases)} OR {_contains_phrase(non_negated_text, affirmative_phrases, _TRAILING_NEGATION_PATTERN)}",
                theme,
            )
        )
    cases += [
        (_contains_phrase(note, keywords.get(theme, ())), negated_theme)
        for theme, negated_theme in NEGATED_THEMES.items()
    ]
    cases.append((f"{note} RLIKE {literal(r'[\p{L}\p{N}]')}", OTHER))
    when_clauses = " ".join(
        f"WHEN {condition} THEN {literal(theme)}" for condition, theme in cases
    )
    return f"CASE {when_clauses} ELSE '{NO_NOTE}' END"


def _contains_phrase(
    text: str, phrases: Sequence[str], excluded_suffix: str = "(?!)"
) -> str:
    """Build a case-insensitive, whole-word match for any phrase, including across line breaks."""
    if not phrases:
        return "false"
    alternation = "|".join(
        r"\s+".join(map(re.escape, phrase.split())) for phrase in phrases
    )
    pattern = rf"(?iU)\b(?:{alternation})\b(?!{excluded_suffix})"
    return f"{text} RLIKE {literal(pattern)}"
