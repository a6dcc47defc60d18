"""Hiring analyses, implemented as DataFrame transformations.

A `candidates` argument accepts raw or cleaned data. An `applicants` argument requires one row per candidate and
standardized channels: pass the cleaned table or `cleaning.applicants(raw_candidates)`. Events and offers can always be raw.
"""
