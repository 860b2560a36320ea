"""Daily pipelines that run jobs in sequence as retryable, resumable stages."""
