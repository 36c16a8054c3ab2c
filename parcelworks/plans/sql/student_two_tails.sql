-- The two-sided tail of column t with `degrees` degrees of freedom: Craig's integral, with the
-- cotangent of its angle written as exp(k / 20).
list_sum([pow(1 + t * t / degrees * (1 + exp(k / 10)), -degrees / 2) / cosh(k / 20) / pi() / 20
          FOR k IN range(-800, 800)])
