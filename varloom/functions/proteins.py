"""The standard genetic code and amino acid names."""

from itertools import product

from varloom.functions.text import translated

# Residues for the 64 codons in the standard order TTT, TTC, TTA, TTG, TCT, ..., GGG; '*' marks a stop codon.
_RESIDUES = "FFLLSSSSYY**CC*WLLLLPPPPHHQQRRRRIIIMTTTTNNKKSSRRVVVVAAAADDEEGGGG"
GENETIC_CODE = {
    "".join(codon): residue
    for codon, residue in zip(product("TCAG", repeat=3), _RESIDUES)
}

THREE_LETTER_NAMES = {
    "A": "Ala",
    "C": "Cys",
    "D": "Asp",
    "E": "Glu",
    "F": "Phe",
    "G": "Gly",
    "H": "His",
    "I": "Ile",
    "K": "Lys",
    "L": "Leu",
    "M": "Met",
    "N": "Asn",
    "P": "Pro",
    "Q": "Gln",
    "R": "Arg",
    "S": "Ser",
    "T": "Thr",
    "V": "Val",
    "W": "Trp",
    "Y": "Tyr",
    "X": "Xaa",
    "*": "Ter",
}


def translate_codons(bases: str) -> str:
    """Translate bases to single-letter residues, reading through stop codons. Incomplete or unknown codons become ``X``."""
    residue = f"coalesce({translated('_codon', GENETIC_CODE)}, 'X')"
    return f"array_join(transform(regexp_extract_all({bases}, '(?s).{{1,3}}', 0), _codon -> {residue}), '')"


def truncate_after_first_stop(bases: str) -> str:
    """Return the bases up to and including the first in-frame stop codon, or the whole sequence if there is none."""
    return f"regexp_extract({bases}, '^(?:(?!TAA|TAG|TGA)...)*+.{{0,3}}', 0)"


def to_three_letter(residues: str) -> str:
    """Convert single-letter residues to three-letter notation."""
    return f"array_join(transform(split({residues}, ''), _residue -> {translated('_residue', THREE_LETTER_NAMES)}), '')"
