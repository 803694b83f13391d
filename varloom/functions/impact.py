"""Impact classification of consequence terms."""

from varloom.functions.text import sql_literals

# Consequence substrings for each impact class, matched with LIKE. The first matching class takes precedence.
IMPACT_TERMS = {
    "high_impact": ("stop_gained", "frameshift", "splice_acceptor", "splice_donor"),
    "moderate_impact": ("missense", "inframe"),
    "low_impact": ("synonymous", "intron"),
}
IMPACT_CLASSES = (*IMPACT_TERMS, "modifier")


def impact_class(consequence: str) -> str:
    """Return the impact class of a consequence, or ``modifier`` if it is null or matches no class."""
    cases = " ".join(
        f"WHEN {consequence} LIKE ANY ({sql_literals(f'%{term}%' for term in terms)}) THEN '{impact}'"
        for impact, terms in IMPACT_TERMS.items()
    )
    return f"CASE {cases} ELSE 'modifier' END"


def impact_rank(impact: str) -> str:
    """Rank an impact class from 1 (most severe) to 4 (least severe)."""
    return f"array_position(array({sql_literals(IMPACT_CLASSES)}), {impact})"
