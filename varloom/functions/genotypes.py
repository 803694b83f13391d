"""SQL expressions for genotypes and their per-allele and per-genotype fields."""

from varloom.functions.text import is_one_of

# Carrier genotypes of a split (biallelic) variant. Haploid and half-missing calls are excluded.
HOM_GENOTYPES = ("1/1", "1|1")
HET_GENOTYPES = ("0/1", "1/0", "0|1", "1|0")

IS_HOM = is_one_of("gt", HOM_GENOTYPES)
IS_HET = is_one_of("gt", HET_GENOTYPES)
IS_CARRIER = is_one_of("gt", HOM_GENOTYPES + HET_GENOTYPES)


def genotype_index(low: str, high: str) -> str:
    """Return the 0-based index of the diploid genotype ``low``/``high`` in a genotype likelihood array."""
    return f"(shiftright(({high}) * (({high}) + 1), 1) + {low})"


def allele_value_indices(vcf_number: str, alt_index: str) -> list[str]:
    """Return the 0-based indices of the values for one ALT in a field declared with VCF ``Number`` A, R or G."""
    return {
        "A": [f"{alt_index} - 1"],
        "R": ["0", alt_index],
        "G": [
            "0",
            genotype_index("0", alt_index),
            genotype_index(alt_index, alt_index),
        ],
    }[vcf_number]


def subset_array_to_alt(values: str, vcf_number: str, alt_index: str) -> str:
    """Subset an array to the values for one ALT, returning null if the array is too short."""
    indices = allele_value_indices(vcf_number, alt_index)
    return f"IF(size({values}) > {indices[-1]}, array({', '.join(f'get({values}, {idx})' for idx in indices)}), NULL)"


def subset_text_list_to_alt(text: str, number_expr: str, alt_index: str) -> str:
    """Subset a comma-separated string to the values for one ALT. Missing values become ``.``.

    ``number_expr`` is a SQL expression for the field's VCF ``Number``.
    """

    def build_when_clause(vcf_number: str) -> str:
        subset = f"transform(array({', '.join(allele_value_indices(vcf_number, alt_index))}), _at -> get(split({text}, ','), _at))"
        return f"WHEN '{vcf_number}' THEN array_join({subset}, ',', '.')"

    return (
        f"CASE {number_expr} {' '.join(map(build_when_clause, 'ARG'))} ELSE {text} END"
    )


def to_biallelic_genotype(gt: str, alt_index: str, other_alt: str = ".") -> str:
    """Recode a genotype as biallelic: 0 is unchanged, ``alt_index`` becomes 1 and other ALTs become ``other_alt``.

    ``other_alt`` is ``.`` or ``0``. Tokens that are not allele indices become ``.``; separators are preserved.
    """
    target_allele = f"CAST({alt_index} AS STRING)"

    def replace_other_alleles(
        gt_expr: str, allele_pattern: str, replacement: str
    ) -> str:
        pattern = f"concat('(?<![^/|])(?!(?:0|', {target_allele}, ')(?![^/|])){allele_pattern}(?![^/|])')"
        return f"regexp_replace({gt_expr}, {pattern}, '{replacement}')"

    recoded_gt = (
        gt if other_alt == "." else replace_other_alleles(gt, "[0-9]+", other_alt)
    )
    return f"""CASE
        WHEN {gt} IN ('0/0', '0|0', './.') OR ({alt_index} = 1 AND {gt} IN ('0/1', '1/1')) THEN {gt}
        ELSE replace({replace_other_alleles(recoded_gt, "[^/|]*", ".")}, {target_allele}, '1')
    END"""


def allele_dosage(gt: str, alt_index: str) -> str:
    """Count the copies of allele ``alt_index`` in a genotype, returning 0 for a null genotype."""
    alleles = f"split(replace(coalesce({gt}, ''), '|', '/'), '/')"
    return f"(size({alleles}) - size(array_remove({alleles}, CAST({alt_index} AS STRING))))"
