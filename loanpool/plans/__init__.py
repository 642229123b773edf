"""End-to-end jobs: screening runs, flag reports, tapes, uploads and audits."""
