"""Data quality checks, raw cell audits and health summaries of past builds."""
