"""Load plans: the jobs that build the stored fact table and keep it up to date."""
