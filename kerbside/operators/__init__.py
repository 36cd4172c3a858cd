"""DataFrame-to-DataFrame operators: preparing sales, choosing copies, reports
and facts read from the lake's object listing."""
