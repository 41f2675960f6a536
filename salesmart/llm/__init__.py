"""Text operators for preparing training data: filters, deduplication, privacy, tokens, chat and pages."""
