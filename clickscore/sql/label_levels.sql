SELECT USRID, level, token FROM levels
