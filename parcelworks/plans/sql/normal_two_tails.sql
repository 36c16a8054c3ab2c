-- The two-sided standard normal tail of column z: Craig's integral, with the cotangent of its
-- angle written as exp(k / 20).
list_sum([exp(-z * z / 2 * (1 + exp(k / 10))) / cosh(k / 20) / pi() / 20 FOR k IN range(-800, 800)])
