WITH
@checkout_test
SELECT n_control, n_treatment, p_control, p_treatment, z, p_value, p_value < 0.05 AS significant
FROM t CROSS JOIN n_tail
