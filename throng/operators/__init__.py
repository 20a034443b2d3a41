"""DataFrame operators: matching, generalizing, counting, scoring, auditing and generating rows."""
