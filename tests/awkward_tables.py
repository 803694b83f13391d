"""Small input tables covering many edge cases. All data is synthetic, including the malformed lines."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from varloom.schemas import ANCESTRIES, EFFECTS_SCHEMA, PEDIGREE_SCHEMA, to_ddl
from varloom.sources.tables import INPUT_SCHEMAS

SAMPLES = [
    "s1",
    "s2",
    "s3",
    "S4",
    "s 5",
    "_s6",
    "é/7",
    "s8:%41+",
    ".s9",
    "s10",
    "s11",
    "s12",
]
GENOTYPES = [
    "0/0",
    "0/1",
    "0/1",
    "1/0",
    "0|1",
    "1|0",
    "1/1",
    "1|1",
    "./.",
    "./1",
    "1",
    "",
    None,
]
FREQUENCIES = [None, math.nan, 0.0, 0.0001, 0.0099, 0.01, 0.3, 1.5e-8]
CONSEQUENCES = [
    "stop_gained",
    "stop-gained",
    "missense_variant&splice_region_variant",
    "splice_donor_region_variant&intron_variant",
    "intron_variant&&intron_variant",
    "MISSENSE_VARIANT",
    "stop_lost",
    "&",
    None,
]
CIGARS = ["40M", "5S30M2H", "0M", "*", "", "10M5", "4M\n", "1234567890M", None]
STRAND_COUNTS = [[0, 0, 0, 0], [1, 2, 3], [1, -1, 1, 1], [None, None, None, None]]
START = datetime(2024, 1, 1)


def reverse_complement(bases: str) -> str:
    return bases.translate(str.maketrans("ACGT", "TGCA"))[::-1]


class EdgeCaseTables:
    """Seeded test data generator with one method per input table, each returning that table's rows."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.between = self.random.randint
        self.contigs = {
            "chr1": self.bases(700)
            + "CAG" * 480
            + self.bases(150).lower()
            + "N" * 20
            + self.bases(90),
            "chr2": "A" * 12 + self.bases(400, "AAACGT"),
            "chr10": "TG" * 20 + self.bases(300),
            "chrX": self.bases(300),
            "chrY": self.bases(200),
        }
        self.variants = [self.variant() for _ in range(1500)]

    def bases(self, length: int, alphabet: str = "ACGT") -> str:
        return "".join(self.random.choices(alphabet, k=length))

    def maybe(self, value, null_rate: float = 0.1):
        return None if self.random.random() < null_rate else value

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return rows + self.random.sample(rows, len(rows) // 10)

    def moment(self) -> datetime:
        return START + timedelta(
            days=self.between(0, 12) * 30, milliseconds=self.pick([0, 400, 1700])
        )

    def alt_for(self, ref: str) -> str:
        return self.pick(
            [
                self.bases(len(ref)),
                self.bases(len(ref)),
                ref[0],
                ref + self.bases(self.between(1, 6)),
                ref + ref[1:],
                ref + "TAA",
                self.bases(self.between(1, 4)) + ref[-1],
                self.pick(["*", "<DEL>", "N"]),
            ]
        )

    def variant(self, contig: str | None = None, pos: int | None = None) -> dict:
        contig = contig or self.pick(list(self.contigs))
        pos = pos or self.between(1, self.pick([190, 190, len(self.contigs[contig])]))
        ref = (
            self.contigs[contig][pos - 1 :][
                : self.pick([1, 1, 1, 1, 2, 2, 3, 4, 4, 7, 30])
            ].upper()
            or "A"
        )
        return {"chr": contig, "pos": pos, "ref": ref, "alt": self.alt_for(ref)}

    def samples(self) -> list[dict]:
        return [
            {
                "sample_id": sample,
                "patient_id": self.maybe(f"p{i // 2}"),
                "population": self.pick(["AFR", "NFE", "NFE", "nfe", "unknown", None]),
                "assay": self.pick(["WES", "WES", "WGS", None]),
                "call_date": self.maybe(date(2024, 1, 1 + i % 3), 0.2),
            }
            for i, sample in enumerate(SAMPLES[1:])
        ]

    def genome_tiles(self) -> list[dict]:
        return [
            {
                "chr": contig,
                "tile": start // 1000,
                "start_pos": start + 1,
                "seq": bases[start : start + 1000],
            }
            for contig, bases in self.contigs.items()
            for start in range(0, len(bases), 1000)
        ]

    def transcripts(self) -> list[dict]:
        rows = []
        for i in range(40):
            contig, strand = self.pick(["chr1", "chr2", "chr10", "chrX"]), self.pick(
                [1, -1]
            )
            exons, start = [], self.between(1, 60)
            for _ in range(self.between(1, 4)):
                exons.append(
                    {
                        "start_pos": start,
                        "end_pos": start + self.pick([0, 1, 3, 12, 30, 36]),
                    }
                )
                start = exons[-1]["end_pos"] + 1 + self.pick([1, 2, 4, 5, 9, 24])
            positions = [
                pos
                for exon in exons
                for pos in range(exon["start_pos"], exon["end_pos"] + 1)
            ]
            left_utr_len, right_utr_len = (
                self.between(0, len(positions) // 5) for _ in range(2)
            )
            cds_positions = positions[left_utr_len : len(positions) - right_utr_len]
            cds = "".join(self.contigs[contig][pos - 1] for pos in cds_positions)
            cds = cds if strand == 1 else reverse_complement(cds)
            rows.append(
                {
                    "transcript_id": f"t{i}",
                    "gene_id": f"g{i // 3}",
                    "symbol": self.maybe(f"GENE{i // 3}"),
                    "biotype": "protein_coding",
                    "chr": contig,
                    "start_pos": positions[0],
                    "end_pos": positions[-1],
                    "strand": strand,
                    "cds_start": self.maybe(cds_positions[0]),
                    "cds_end": self.maybe(cds_positions[-1]),
                    "cds_seq": self.maybe(self.pick([cds, cds, cds.lower(), cds[:-4]])),
                    "canonical": self.pick([True, False, None]),
                    "exons": exons,
                }
            )
        return rows

    def genotypes(self) -> list[dict]:
        rows = [
            variant
            | {
                "filter": self.pick(["PASS"] * 6 + ["pass", "LowQual", None]),
                "sample_id": self.pick(SAMPLES),
                "gt": self.pick(GENOTYPES),
                "ad": self.maybe([self.between(0, 3), 9]),
                "dp": self.maybe(self.between(29, 31)),
                "gq": self.maybe(self.between(98, 99), 0.3),
                "lad": self.pick([None, 19, 20, 20, 35, 40]),
                "import_id": self.between(1, 2),
                "imported_at": self.moment(),
            }
            for variant in self.variants + self.variants[:100] * 8
        ]
        return self.with_repeats(rows)

    def population_freqs(self) -> list[dict]:
        af_cols = ["af_joint", *(f"af_{ancestry}" for ancestry in ANCESTRIES)]
        rows = [
            variant
            | {name: self.pick(FREQUENCIES) for name in af_cols}
            | {"ac": self.maybe(3), "an": 900, "nhomalt": 0}
            for variant in self.random.choices(self.variants[:600], k=500)
        ]
        return self.with_repeats(rows)

    def annotations(self) -> list[dict]:
        string_values = [
            None,
            None,
            "",
            ".",
            "3/12",
            "a,b|c;d=e f",
            "tab\there\r\n",
            ' "quoted" ',
            "é\\N",
        ]
        rows = []
        for variant in self.random.choices(self.variants[:300], k=700):
            effect_fields = {
                name: self.pick(
                    [*FREQUENCIES, math.inf, 1e12, -1e-12]
                    if dtype == "double"
                    else string_values
                )
                for name, dtype in EFFECTS_SCHEMA.items()
            }
            id_fields = {
                "id": self.pick(["b", "B", None]),
                "consequence": self.pick(CONSEQUENCES),
                "symbol": self.maybe(f"GENE{self.between(0, 3)}"),
                "feature": self.maybe(f"t{self.between(0, 50)}"),
            }
            contig_field = {
                "chrom": self.pick([variant["chr"]] * 9 + [variant["chr"][3:], "01"])
            }
            rows.append(variant | effect_fields | id_fields | contig_field)
        return self.with_repeats(rows)

    def known_variants(self) -> list[dict]:
        resources = [
            "hapmap",
            "omni",
            "1000G",
            "mills",
            "dbsnp",
            "dbsnp",
            "clinvar",
            "cadd",
            "protein_scores",
            "other",
        ]
        rows = [
            variant
            | {
                "resource": self.pick(resources),
                "id": self.maybe(f"rs{self.between(8, 12)}"),
                "significance": self.pick(
                    ["Benign", "benign", " Pathogenic", "", None]
                ),
                "condition_name": self.pick(["Zeta", "alpha", "Éta", None]),
                "transcript_id": self.maybe(f"t{self.between(0, 5)}"),
                "cadd_phred": self.pick(FREQUENCIES),
                "revel": self.pick(FREQUENCIES),
                "polyphen": self.pick(["benign", "Damaging", None]),
                "sift": self.pick(["tolerated", "deleterious", None]),
            }
            for variant in self.random.choices(self.variants[:300], k=4000)
        ]
        return self.with_repeats(rows)

    def alignments(self) -> list[dict]:
        def make_cigar() -> str:
            return "".join(
                f"{self.between(0, 12)}{self.pick('MMMIDNSHP=X')}"
                for _ in range(self.between(1, 7))
            )

        rows = [
            {
                "sample_id": self.pick(SAMPLES[4:9]),
                "qname": f"read{i // 2}",
                "flag": self.pick([0, 99, 147, 16, self.between(0, 4095)]),
                "chr": self.maybe(self.pick(["chr1", "chr2"]), 0.02),
                "pos": self.maybe(
                    self.pick([1, 100, 65_500]) + self.between(0, 40), 0.02
                ),
                "mapq": self.pick([0, 60]),
                "cigar": self.pick([make_cigar(), make_cigar(), *CIGARS]),
                "tlen": self.between(-400, 400),
                "read_length": self.pick([40, 40, 0, None]),
                "nm": self.maybe(self.between(0, 3)),
            }
            for i in range(1500)
        ]
        long_read = {
            "sample_id": "long",
            "qname": "r",
            "flag": 0,
            "chr": "chr2",
            "pos": 7,
            "cigar": "140000M",
        }
        unmapped_read = {"sample_id": "unmapped", "qname": "@r", "flag": 516}
        return self.with_repeats(rows) + [
            row | {"mapq": 0, "tlen": 0} for row in (long_read, unmapped_read)
        ]

    def gvcf_record(self, contig: str, pos: int) -> dict:
        ref = self.variant(contig, pos)["ref"]
        if self.random.random() < 0.5:
            end_pos = pos + self.pick([0, 3, 10, 60, 5000, -1])
            likelihoods = self.pick(
                [[0, 30, 400], [0, 30, 400], [0, 3, 45], [0, 0, 0], [0, 9], None]
            )
            return {
                "ref": ref[0],
                "end_pos": end_pos,
                "alts": ["<NON_REF>"],
                "gt": "0/0",
                "pl": likelihoods,
            }
        alts = [self.alt_for(ref) for _ in range(self.pick([1, 1, 2, 3]))]
        alts += self.pick(
            [["<NON_REF>"]] * 12 + [[], [None, "<NON_REF>"], ["<*>", "."], ["a,c"]]
        )
        n_alleles = len(alts) + 1
        n_depths = n_alleles - self.pick([0, 0, 0, 2])
        return {
            "ref": ref,
            "end_pos": pos + len(ref) - 1,
            "alts": alts,
            "qual": self.pick(
                [35.5, 9.99, 120.0, -3.0, 1e16, math.nan, math.inf, None]
            ),
            "gt": self.pick([*GENOTYPES, "1/2", "2|3", "0/1/2", "1:x"]),
            "ad": self.maybe(
                [self.maybe(self.between(0, 30), 0.03) for _ in range(n_depths)]
            ),
            "pl": self.maybe(
                [
                    self.maybe(self.between(0, 40) * 9, 0.01)
                    for _ in range(math.comb(n_alleles + 1, 2))
                ]
            ),
            "sb": self.pick(
                [[self.between(0, 25) for _ in range(4)]] * 6 + STRAND_COUNTS
            ),
            "mq": self.pick([60.0, 60.0, 40.0, 31.5, math.nan, None]),
            "mq_rank_sum": self.pick([0.3, 0.1, -12.5, -13.0, math.nan, None]),
            "read_pos_rank_sum": self.pick([1.25, 0.5, -8.0, -9.0, None]),
        }

    def gvcf_records(self) -> list[dict]:
        start_positions = {
            "chr1": [*range(1, 40), *range(2035, 2060)],
            "chr2": range(1, 50),
        }
        start_positions |= {"chrX": range(1, 30), "chrY": range(1, 9)}
        rows = [
            {"sample_id": sample, "cohort": cohort, "chr": contig, "pos": pos}
            | {"dp": self.pick([None, 0, 25, 25, 31, 31]), "gq": self.maybe(50)}
            | self.gvcf_record(contig, pos)
            for cohort, cohort_samples in (
                ("c1", SAMPLES[:8]),
                ("_c/2 %", SAMPLES[6:]),
                ("007", SAMPLES[:1]),
            )
            for sample in cohort_samples
            for contig, positions in start_positions.items()
            for pos in self.random.sample(positions, len(positions) // 4)
        ]
        return self.with_repeats(rows)

    def family_gvcf_records(self) -> list[dict]:
        return self.gvcf_records()

    def pedigree(self) -> list[dict]:
        s = SAMPLES
        parents = [
            (s[1], s[2]),
            (s[6], s[7]),
            (s[6], s[7]),
            (s[7], s[6]),
            (s[4], s[0]),
            (s[0], s[0]),
            (None, s[7]),
        ]
        parents += [(s[8], "unregistered"), (s[6], s[7]), (s[8], s[11])]
        sexes = ["male", "female", "Male", None, "male"] * 2
        return [
            dict(zip(PEDIGREE_SCHEMA, (child, *pair, sex)))
            for child, pair, sex in zip(SAMPLES, parents, sexes)
        ]

    def vcf_record(self, n_samples: int) -> str:
        variant = self.pick(self.variants[:300])
        alts = [
            variant["alt"],
            *(self.alt_for(variant["ref"]) for _ in range(self.pick([0, 0, 1, 2, 11]))),
        ]
        alt = self.pick(
            [",".join(alts)] * 12
            + [".", "<NON_REF>", f"<*>,{alts[0].lower()}", "A,,C", ""]
        )

        def make_int_list(count: int) -> str:
            valid_value = ",".join(str(self.between(0, 40)) for _ in range(count))
            return self.pick([valid_value] * 8 + ["3", ".", "1,.", "", "-1,2"])

        def make_feature_value() -> str:
            valid_value = f"{self.random.uniform(-15, 70):.1f}"
            return self.pick(
                [valid_value] * 6 + ["2", "-8.0e+00", "NaN", "1e999", "1,2", "", "7d"]
            )

        feature_keys = (
            "QD",
            "QD",
            "MQ",
            "RAW_MQ",
            "MQRankSum",
            "ReadPosRankSum",
            "FS",
            "SOR",
            "DP",
        )
        info = [f"{key}={make_feature_value()}" for key in feature_keys]
        info += [
            f"{key}={make_int_list(len(alts) + 1)}" for key in ("AC", "RD", "GC", "XX")
        ] + ["DB", "AC", "FS", ""]
        format_keys = self.pick(
            ["GT:AD:DP:GQ:PL", "GT:AD:DP:GQ:PL", "DP:GT:LAD:AD:DP", "AD"]
        ).split(":")

        def make_sample_field() -> str:
            gt = self.pick(
                ["0/0", "0/1", "1|2", "2/2", "10/1", "./.", "1", "0/", "01/x", ""]
            )
            values = {
                "GT": gt,
                "PL": make_int_list(math.comb(len(alts) + 2, 2)),
                "DP": make_int_list(1),
                "GQ": "1234567890",
            }
            subfields = [
                values.get(key, make_int_list(len(alts) + 1)) for key in format_keys
            ] + ["extra"]
            return ":".join(
                subfields[
                    : self.pick(
                        [1, len(format_keys), len(format_keys), len(format_keys) + 1]
                    )
                ]
            )

        fields = [
            self.pick([variant["chr"]] * 20 + ["1", ""]),
            self.pick(
                [str(variant["pos"])] * 20
                + ["0", "007", "-4", "1e3", " 5", "999999", "9" * 18, "9" * 19]
            ),
            self.pick([".", "own1", "Own2"]),
            self.pick([variant["ref"]] * 12 + [variant["ref"].lower(), "T", "", "R"]),
            alt,
            self.pick([".", "50", "1.5e2", "inf", "+.5"]),
            self.pick([".", "PASS", "PASS", "LowQual", ""]),
            self.pick([";".join(self.random.sample(info, 11))] * 9 + ["."]),
            *(
                [
                    ":".join(format_keys),
                    *(make_sample_field() for _ in range(n_samples)),
                ]
                if n_samples
                else []
            ),
        ]
        return "\t".join(self.pick([fields] * 20 + [fields[:5], [*fields, ""]]))

    def vcf_lines(self) -> list[dict]:
        fixed_columns = "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO"

        def make_joint_vcf(samples: list[str], *info_specs: str) -> list[str]:
            info_lines = [
                f'##INFO=<ID={key},Number={number},Description="x">'
                for key, number in map(str.split, info_specs)
            ]
            header = [
                "##fileformat=VCFv4.2",
                *info_lines,
                "##contig=<ID=chr1,length=9>",
                "##contig=<ID=chr2>",
            ]
            records = [self.vcf_record(len(samples)) for _ in range(150)]
            column_header = "\t".join(
                [fixed_columns, *(["FORMAT", *samples] if samples else [])]
            )
            return [*header, column_header, *records, "", "#CHROM\tlate", *records[:5]]

        def make_annotated_vcf(csq_format: str) -> list[str]:
            values = ["", ".", "0.25", "1e-3", "nan", "stop_gained", "a%3Bb"]
            lines = [
                f'##INFO=<ID=CSQ,Number=.,Description="Effects. {csq_format}">',
                fixed_columns,
            ]
            for variant in self.random.sample(self.variants[:200], 30):
                entries = (
                    "|".join(self.random.choices(values, k=self.between(0, 7)))
                    for _ in range(3)
                )
                info = self.pick(
                    ["CSQ={}", "XCSQ=x;CSQ={};CSQ=y", "CSQ;CSQ={}", "DB"]
                ).format(",".join(entries))
                alt = self.pick([variant["alt"]] * 5 + ["a,C", "."])
                lines.append(
                    f"{variant['chr']}\t{variant['pos']}\t.\t{variant['ref']}\t{alt}\t.\t.\t{info}"
                )
            return lines

        files = {
            "joint/c1/a.vcf": make_joint_vcf(
                ["s2", "s1", "S4"], "AC A", "RD R", "GC G", "AC R"
            ),
            "joint/c1/_b é.vcf": make_joint_vcf(["s3", "s1", "s1"], "RD 1", "GC A"),
            "joint/c1/sites.vcf": make_joint_vcf([], "AC A"),
            "joint/c2/sites.vcf": make_joint_vcf([]),
            "joint/c2/headless.vcf": [self.vcf_record(1)],
            "joint/c3/empty.vcf": [
                "##INFO=<ID=X,Type=Flag,Number=0>",
                fixed_columns,
                "",
            ],
            "annotated/a.vcf": make_annotated_vcf(
                "Format: Allele|Consequence|gnomADe_AF|gnomAD_AF|SYMBOL|REVEL"
            ),
            "annotated/b.vcf": make_annotated_vcf("Format: MAX_AF|consequence"),
            "annotated/c.vcf": make_annotated_vcf("No layout"),
        }
        return [
            {"path": path, "line_no": line_no, "line": line}
            for path, lines in files.items()
            for line_no, line in enumerate(lines, start=1)
        ]

    def benchmark_calls(self) -> list[dict]:
        rows = [
            variant
            | {
                "caller": caller,
                "sample_id": sample,
                "gt": self.pick(["0/1", "1|0", "1/1", "1/2", *GENOTYPES]),
            }
            | self.pick(
                [{}] * 6
                + [
                    {"alt": f"{variant['alt'].lower()},T"},
                    {"ref": "T"},
                    {"chr": "1"},
                    {"alt": ""},
                ]
            )
            for caller, samples in (
                ("truth", "ab"),
                ("x", "abc"),
                ("Y", "ac"),
                ("z", "a"),
            )
            for sample in samples
            for variant in self.random.sample(self.variants[:400], 250)
        ]
        return self.with_repeats(rows)

    def qc_report(self) -> str:
        fields = {
            "sample_id": self.pick([*SAMPLES, ""]),
            "mean_coverage": self.pick(
                ["100", "99.995", "2.675", "1e2", "NA", "-nan", "", " 31"]
            ),
            "mapping_rate": self.pick(["95.0%", "94.999", "99%%", "%", "inf"]),
            "tstv_ratio": self.pick(["3.0", "3.5", "3.505", "-0.001", ".5"]),
            "n_variants": self.pick(["12", "-3", "1.5", "x"]),
            "qc_status": self.pick(
                ["true", "TRUE", "True", "false", "false", "yes", ""]
            ),
            "fail_reasons": self.pick(
                [
                    "",
                    "LOW_COVERAGE(1x); LOW_COVERAGE ",
                    '"ABNORMAL_TSTV"; ',
                    "low_mapping_rate",
                ]
            ),
            "lane": "1",
        }
        columns = self.random.sample(list(fields), self.pick([8, 8, 6]))
        rows = [
            "\t".join([*columns, columns[0]]),
            "\t".join([*(fields[name] for name in columns), "ignored"]),
            "short",
        ]
        return self.pick(["\n", "\r\n", "\n\n"]).join(
            ["", *rows[: self.pick([1, 2, 2, 3])], ""]
        )

    def stored_files(self) -> list[dict]:
        intervals = [
            "chr1\t0\t150",
            "chr1\t100\t900\tname",
            "chr1\t100\t900",
            "chr2\t5\t999999999999",
            "chrX\t20\t21",
        ]
        invalid_lines = [
            "# note",
            "track x",
            "browser",
            "",
            "chr1\t9\t9",
            "chr1\t9\t3",
            "\t1\t2",
            "chr1\t-1\t5",
            "chr1\t4",
        ]
        positions = [
            f"{variant['chr']}\t{variant['pos']}" for variant in self.variants[:60]
        ]
        body_by_path = {
            f"qc/run{i % 3}/r{i // 3}.qc_summary.tsv": self.qc_report()
            for i in range(150)
        } | {
            "qc/null.qc_summary.tsv": None,
            "qc/old.qc_summary.tsv.bak": self.qc_report(),
            "regions/confident/a.bed": "\r\n".join(invalid_lines + intervals),
            "regions/repeats/a.bed": "chr1\t690\t2140\nchr2\t0\t12\nchr2\t3\t7\n",
            "regions/lookup/a.pos": "\n".join(
                [*positions, *positions[:3], "chr1\t0", "chr1"]
            ),
            "regions/notes.txt": "chr1\t1\t2",
            "gene_disease/a.tsv": "#GENE0\tno\tAR\nGENE0\tZ\tAD\r\nGENE0\té\t\nGENE1\ta\tAR\n",
            "gene_disease/b.tsv": "GENE1\ta\tAR\nGENE2\n\tlost\tAR\n",
        }
        gvcf_paths = [f"gvcfs/{sample}.g.vcf.gz" for sample in SAMPLES[:-1]]
        gvcf_paths += [
            "gvcfs/rerun/s1.g.vcf.g.vcf.gz",
            'gvcfs/"a\tb".g.vcf.gz',
            "gvcfs/.g.vcf.gz",
            "gvcfs_old/s1.g.vcf.gz",
        ]
        binary_paths = [
            *gvcf_paths,
            *(f"{path}.tbi" for path in gvcf_paths[2:]),
            "gvcfs/s1.G.VCF.GZ",
        ]
        rows = [
            {
                "path": path,
                "size_bytes": self.pick([0, 5, 5, 5]),
                "modified_at": self.moment(),
                "body": body,
            }
            for path, body in (body_by_path | dict.fromkeys(binary_paths)).items()
        ]
        return self.random.sample(rows, len(rows))


def write_table(folder: Path, name: str, rows: list[dict]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(to_ddl(INPUT_SCHEMAS[name])))
    pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")


def write_edge_case_tables(folder: Path, seed: int = 1) -> None:
    tables = EdgeCaseTables(seed)
    for name in INPUT_SCHEMAS:
        write_table(folder, name, getattr(tables, name)())
