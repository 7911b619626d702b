"""DataFrame operators: the SCD2 merge and its views, history checks, count reports."""
