"""Command-line interface for the corpus jobs: ``python -m riskladder.llm [job] [options]``."""

from riskladder.cli import main
from riskladder.llm import jobs

JOBS = (
    jobs.html_main_text,
    jobs.toxicity_scores,
    jobs.pii_pseudonyms,
    jobs.exact_dedup,
    jobs.simhash_near_dedup,
    jobs.embedding_near_dedup,
    jobs.substring_dedup,
    jobs.suffix_array_dedup,
    jobs.domain_mix,
    jobs.bpe_round_trip,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS}, default_job="exact_dedup")
