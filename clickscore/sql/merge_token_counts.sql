SELECT USRID, level, token, n FROM token_counts
