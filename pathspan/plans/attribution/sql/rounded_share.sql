-- An aggregate over one channel's touches in one path: their credit, to five places.
(100000 * sum(numerator) // min(denominator)
 + CASE sign(2 * (100000 * sum(numerator) % min(denominator)) - min(denominator))
       WHEN 1 THEN 1 WHEN 0 THEN bool_or(i = n)::INTEGER ELSE 0 END
)::INTEGER * 0.00001
