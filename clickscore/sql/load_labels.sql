SELECT USRID, CAST(FLAG AS INTEGER) AS FLAG FROM spine
