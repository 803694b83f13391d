"""Writers for Parquet tables, VCF, gVCF and tab-separated text."""
