"""SQL expressions for identifying, classifying and trimming alleles."""

from varloom.functions.text import is_one_of, matches, common_suffix_length

NON_REF = "<NON_REF>"
# ALT values that stand for "no allele" or "any other allele".
PLACEHOLDER_ALLELES = (NON_REF, "<*>", ".")

TRANSITIONS = ("A>G", "G>A", "C>T", "T>C")
TRANSVERSIONS = ("A>C", "A>T", "C>A", "C>G", "G>C", "G>T", "T>A", "T>G")

VARIANT_ID = "concat(chr, '-', CAST(pos AS STRING), '-', ref, '-', alt)"
VARIANT_TYPE = "IF(length(ref) = length(alt), 'SNP', 'INDEL')"


def is_placeholder(alt: str) -> str:
    return f"({alt} IS NULL OR {is_one_of(alt, PLACEHOLDER_ALLELES)})"


def is_base_sequence(allele: str) -> str:
    """Check whether the allele is a sequence of upper-case bases, as opposed to ``*`` or ``<DEL>``."""
    return f"({is_one_of(allele, 'ACGT')} OR {matches(allele, '[ACGTN]+')})"


def reverse_complement(bases: str) -> str:
    return f"reverse(translate({bases}, 'ACGT', 'TGCA'))"


def base_changes(ref: str, alt: str) -> str:
    """Return the substitutions between two equal-length alleles as an array of strings such as ``A>G``."""
    return f"""IF(length({ref}) = 1 AND {ref} <> {alt},
        array(concat({ref}, '>', {alt})),
        filter(
            zip_with(split({ref}, ''), split({alt}, ''), (_old, _new) -> IF(_old = _new, '', concat(_old, '>', _new))),
            _change -> _change <> ''))"""


def allele_class(ref: str, alt: str) -> str:
    """Classify a REF/ALT pair as SNP, MNP, INDEL or OTHER. Alleles must be upper case."""
    return f"""CASE
        WHEN {alt} = {ref} OR NOT {is_base_sequence(alt)} THEN 'OTHER'
        WHEN length({alt}) <> length({ref}) THEN 'INDEL'
        WHEN size({base_changes(ref, alt)}) = 1 THEN 'SNP'
        ELSE 'MNP'
    END"""


def trim_shared_suffix(ref: str, alt: str) -> str:
    """Return a struct of ``ref`` and ``alt`` trimmed of the common suffix that a multi-allelic record adds."""
    trim_len = (
        f"least({common_suffix_length(ref, alt)}, length({ref}) - 1, length({alt}) - 1)"
    )
    return f"""named_struct(
        'ref', left({ref}, length({ref}) - {trim_len}), 'alt', left({alt}, length({alt}) - {trim_len}))"""
