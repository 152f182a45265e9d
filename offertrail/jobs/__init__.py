"""Jobs that write operator results to storage. Each is safe to rerun after an interruption."""
