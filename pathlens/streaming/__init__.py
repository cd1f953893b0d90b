"""Structured Streaming jobs that keep weekly activity, growth, follow-up rates
and session paths current as delivery files arrive."""
