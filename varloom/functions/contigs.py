"""Human contig names and sort order."""

from varloom.functions.text import literal

# Joint genotyping covers the autosomes and chrX.
CALLED_CONTIGS = (*(f"chr{number}" for number in range(1, 23)), "chrX")
KARYOTYPIC_ORDER = (*CALLED_CONTIGS, "chrY", "chrM")


def contig_rank(contig: str) -> str:
    """Return the 1-based rank in karyotypic order (chr2 before chr10). Unlisted contigs share the last rank."""
    cases = " ".join(
        f"WHEN {literal(name)} THEN {rank}"
        for rank, name in enumerate(KARYOTYPIC_ORDER, start=1)
    )
    return f"CASE {contig} {cases} ELSE {len(KARYOTYPIC_ORDER) + 1} END"
