"""The warehouse's batch jobs, from source extraction to report publishing."""
